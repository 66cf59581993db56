SELECT DISTINCT product_id, product_name, discontinued_date
FROM products JOIN order_lines USING (product_id) JOIN order_headers USING (order_id)
WHERE discontinued_date <= DATE '1998-01-01'
  AND order_date BETWEEN TIMESTAMP '1997-01-01' AND TIMESTAMP '1998-01-01'
