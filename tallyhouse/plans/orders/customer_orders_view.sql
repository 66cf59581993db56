SELECT line_id, store_name AS company_name, order_id, order_date, product_id, product_name,
       qty, unit_price, (unit_price * qty)::DECIMAL(38, 4) AS total_price
FROM order_lines
JOIN order_headers USING (order_id)
JOIN customer_accounts USING (customer_id)
JOIN products USING (product_id)
