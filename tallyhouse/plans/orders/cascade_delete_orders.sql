WITH deleted AS (
    SELECT order_id FROM order_headers
    INTERSECT
    SELECT order_id FROM order_requests WHERE request_type = 'delete_order'
)
SELECT 'order_headers' AS table_name, order_id AS row_id, order_id
FROM order_headers ANTI JOIN deleted USING (order_id)
UNION ALL
SELECT 'order_lines', line_id, order_id FROM order_lines ANTI JOIN deleted USING (order_id)
