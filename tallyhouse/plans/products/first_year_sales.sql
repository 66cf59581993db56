SELECT line_id, product_id, year(order_date)::INTEGER AS first_year, qty, unit_price
FROM order_lines JOIN order_headers USING (order_id)
QUALIFY rank() OVER (PARTITION BY product_id ORDER BY year(order_date)) = 1
