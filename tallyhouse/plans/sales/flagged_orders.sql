SELECT order_id, customer_id, order_date, total_due,
       order_date >= TIMESTAMP '1996-12-31' AS is_recent,
       coalesce(total_due > 200, false) AS is_large,
       coalesce(strlen(order_note) > 15, false) AS has_long_note
FROM order_headers
WHERE is_recent OR is_large OR has_long_note
