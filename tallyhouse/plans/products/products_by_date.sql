SELECT order_date::DATE AS order_day, count(DISTINCT product_name) AS num_sold,
       string_agg(DISTINCT product_name, ',' ORDER BY product_name) AS product_names
FROM order_lines JOIN order_headers USING (order_id) JOIN products USING (product_id)
WHERE product_name IS NOT NULL
GROUP BY ALL
