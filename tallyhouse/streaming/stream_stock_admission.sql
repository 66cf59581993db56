WITH RECURSIVE valid AS MATERIALIZED (
    SELECT product_id, qty, stock_qty,
           row_number() OVER (PARTITION BY product_id ORDER BY seq) AS turn
    FROM (SELECT DISTINCT * FROM order_requests) JOIN products USING (product_id)
    WHERE request_type = 'insert' AND order_id IS NOT NULL AND qty >= 1
), walk(product_id, turn, taken, stock) AS (
    SELECT product_id, 0::BIGINT, 0, stock_qty::BIGINT FROM valid WHERE turn = 1
    UNION ALL
    SELECT v.product_id, v.turn, if(v.qty > w.stock, 0, v.qty),
           if(v.qty > w.stock, w.stock, w.stock - v.qty)
    FROM walk w JOIN valid v ON v.product_id = w.product_id AND v.turn = w.turn + 1
)
SELECT product_id, count(*) FILTER (taken > 0) AS accepted, count(*) FILTER (taken = 0) AS refused,
       sum(taken)::BIGINT AS units_taken, min(stock) AS stock_left
FROM walk
WHERE turn > 0
GROUP BY product_id
