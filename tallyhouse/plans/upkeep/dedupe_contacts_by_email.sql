SELECT customer_id, email, first_name, last_name
FROM customer_accounts
QUALIFY email IS NULL OR customer_id = min(customer_id) OVER (PARTITION BY email)
