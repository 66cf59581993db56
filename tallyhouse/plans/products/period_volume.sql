SELECT product_id, product_name, sum(qty)::BIGINT AS units
FROM order_lines JOIN order_headers USING (order_id) JOIN products USING (product_id)
WHERE strftime(order_date, '%Y-%m') = '2020-02'
GROUP BY product_id, product_name
HAVING units >= 100
