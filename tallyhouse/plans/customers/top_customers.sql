SELECT customer_id, first_name, last_name, sum(total_due) AS total_business,
       row_number() OVER (ORDER BY sum(total_due) DESC NULLS LAST, customer_id) AS spend_rank
FROM order_headers JOIN customer_accounts USING (customer_id)
WHERE person_id IS NOT NULL
GROUP BY customer_id, first_name, last_name
QUALIFY spend_rank <= 10
