SELECT order_id, customer_id, order_date, total_due,
       CASE WHEN recorded_at < TIMESTAMP '2020-01-01' THEN 1
            WHEN recorded_at < TIMESTAMP '2020-07-01' THEN 2
            ELSE 3 END AS run_no
FROM order_headers
