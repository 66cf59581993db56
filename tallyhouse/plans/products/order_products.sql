SELECT line_id, order_id, order_date, year(order_date)::INTEGER AS order_year,
       product_name, unit_price
FROM order_lines JOIN order_headers USING (order_id) JOIN products USING (product_id)
