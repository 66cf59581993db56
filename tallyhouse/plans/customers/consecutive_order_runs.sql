SELECT a.customer_id, count(*) AS run_starts
FROM order_headers a
JOIN order_headers b ON (b.order_id, b.customer_id) = (a.order_id + 1, a.customer_id)
JOIN order_headers c ON (c.order_id, c.customer_id) = (a.order_id + 2, a.customer_id)
GROUP BY ALL
