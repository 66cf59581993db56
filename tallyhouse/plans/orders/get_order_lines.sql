SELECT seq, order_id, if(line_id IS NULL, 'not_found', 'found') AS outcome,
       line_id, product_id, qty, unit_price, discount, line_total
FROM (SELECT DISTINCT seq, order_id FROM order_requests WHERE request_type = 'get')
LEFT JOIN order_lines USING (order_id)
