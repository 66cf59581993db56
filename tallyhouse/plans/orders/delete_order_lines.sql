WITH requests AS (
    SELECT DISTINCT seq, order_id, product_id,
           seq = min(seq) OVER (PARTITION BY order_id, product_id) AS is_first
    FROM order_requests
    WHERE request_type = 'delete'
), counted AS (
    SELECT seq, order_id, product_id, count(line_id) FILTER (is_first) AS lines_deleted
    FROM requests LEFT JOIN order_lines USING (order_id, product_id)
    GROUP BY ALL
)
SELECT seq, order_id, product_id, if(lines_deleted > 0, 'deleted', 'invalid') AS outcome,
       lines_deleted
FROM counted
