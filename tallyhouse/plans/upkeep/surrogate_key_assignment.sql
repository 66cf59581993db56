SELECT order_id, row_number() OVER (ORDER BY load_no, order_date, order_id) AS order_sk, load_no
FROM (SELECT *, if(recorded_at < TIMESTAMP '2020-01-01', 1, 2) AS load_no FROM order_headers)
