SELECT order_date::DATE AS order_day, count(DISTINCT customer_id) AS active_customers
FROM order_headers
WHERE order_day BETWEEN DATE '2019-06-28' AND DATE '2019-07-27'
GROUP BY ALL
