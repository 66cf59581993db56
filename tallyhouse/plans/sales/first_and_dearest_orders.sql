(SELECT 'first' AS pick, order_id, customer_id, order_date, total_due
 FROM order_headers ORDER BY order_date, order_id LIMIT 1)
UNION ALL
SELECT 'dearest', order_id, customer_id, order_date, total_due
FROM order_headers
WHERE total_due = (SELECT max(total_due) FROM order_headers)
