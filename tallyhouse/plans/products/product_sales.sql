SELECT product_name, count(*) AS line_count, sum(qty)::BIGINT AS units,
       sum(line_total) FILTER (order_id IN (SELECT order_id FROM order_headers)) AS revenue,
       count(*) > 1000 AS is_often, count(*) < 10 AS is_rare
FROM order_lines JOIN products USING (product_id)
GROUP BY product_name
