SELECT store_name, count(*) AS order_count, sum(total_due) AS total_sales,
       coalesce(sum(total_due) > 500000, false) AS is_high_selling, count(*) > 200 AS is_busy
FROM order_headers JOIN customer_accounts USING (customer_id)
WHERE store_id IS NOT NULL
GROUP BY store_name
