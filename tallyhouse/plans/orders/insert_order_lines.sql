WITH RECURSIVE requests AS (
    SELECT DISTINCT seq, order_id, product_id, qty, unit_price, discount
    FROM order_requests
    WHERE request_type = 'insert'
), valid AS MATERIALIZED (
    SELECT seq, product_id, qty, stock_qty,
           row_number() OVER (PARTITION BY product_id ORDER BY seq) AS turn
    FROM requests JOIN products USING (product_id)
    WHERE order_id IS NOT NULL AND qty >= 1
), walk(product_id, turn, seq, accepted, stock) AS (
    SELECT product_id, 0::BIGINT, NULL::BIGINT, false, stock_qty::BIGINT FROM valid WHERE turn = 1
    UNION ALL
    SELECT v.product_id, v.turn, v.seq, coalesce(v.qty <= w.stock, true),
           if(v.qty <= w.stock, w.stock - v.qty, w.stock)
    FROM walk w JOIN valid v ON v.product_id = w.product_id AND v.turn = w.turn + 1
)
SELECT r.seq, r.order_id, r.product_id, r.qty,
       CASE w.accepted WHEN true THEN 'accepted' WHEN false THEN 'no_stock' ELSE 'invalid' END
           AS outcome,
       if(w.accepted, coalesce(r.unit_price, p.list_price), NULL) AS unit_price,
       if(w.accepted, coalesce(r.discount, 0), NULL)::DECIMAL(5, 2) AS discount,
       w.stock AS stock_after
FROM requests r
LEFT JOIN walk w ON w.seq = r.seq
LEFT JOIN products p ON p.product_id = r.product_id
