WITH summary AS (
    SELECT order_id, sum(line_total) AS total_cost, sum(qty)::BIGINT AS total_qty,
           min(qty) AS min_qty, max(qty) AS max_qty, avg(qty) AS avg_qty
    FROM order_lines
    GROUP BY ALL
)
SELECT order_id, customer_id, order_date, total_cost, total_qty, min_qty, max_qty, avg_qty,
       total_qty > 300 AS is_large,
       row_number() OVER (ORDER BY total_cost DESC NULLS LAST, order_id) AS cost_rank
FROM summary LEFT JOIN order_headers USING (order_id)
