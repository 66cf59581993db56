SELECT DISTINCT postal_code
FROM products
JOIN order_lines USING (product_id)
JOIN order_headers USING (order_id)
JOIN addresses ON address_id = ship_to_address_id
WHERE product_name = 'Tofu'
