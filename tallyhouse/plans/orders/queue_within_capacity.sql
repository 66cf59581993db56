WITH loaded AS (
    SELECT seq, qty, (sum(qty) OVER (ORDER BY seq))::BIGINT AS running_qty
    FROM (SELECT DISTINCT seq, qty FROM order_requests WHERE request_type = 'insert' AND qty > 0)
)
SELECT *, running_qty <= 1000 AND lead(running_qty, 1, 1001) OVER (ORDER BY seq) > 1000
           AS is_last_fit
FROM loaded
