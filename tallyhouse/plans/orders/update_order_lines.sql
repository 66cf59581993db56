WITH requests AS (
    SELECT DISTINCT * FROM order_requests WHERE request_type = 'update'
), patched AS (
    SELECT l.line_id, l.order_id, l.product_id, l.qty AS old_qty,
           coalesce(arg_max(r.qty, r.seq), l.qty) AS qty,
           coalesce(arg_max(r.unit_price, r.seq), l.unit_price) AS unit_price,
           coalesce(arg_max(r.discount, r.seq), l.discount) AS discount,
           count(r.seq) AS patches
    FROM order_lines l LEFT JOIN requests r USING (order_id, product_id)
    GROUP BY l.line_id, l.order_id, l.product_id, l.qty, l.unit_price, l.discount
)
SELECT line_id, order_id, product_id, qty, unit_price, discount, patches,
       (stock_qty - sum(qty::BIGINT - old_qty) OVER (PARTITION BY product_id))::BIGINT
           AS stock_after
FROM patched LEFT JOIN products USING (product_id)
