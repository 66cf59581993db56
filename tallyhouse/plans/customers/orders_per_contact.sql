SELECT first_name, last_name, first_name || ' ' || last_name AS contact_name,
       count(*) AS order_count, count(*) > 3 AS is_frequent
FROM order_headers JOIN customer_accounts USING (customer_id)
WHERE person_id IS NOT NULL
GROUP BY first_name, last_name
