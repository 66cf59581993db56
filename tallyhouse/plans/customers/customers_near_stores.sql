WITH stores AS (FROM customer_accounts WHERE store_id IS NOT NULL)
SELECT customer_id, account_number,
       coalesce(bool_or(city IN (SELECT store_city FROM stores)), false) AS same_city,
       coalesce(bool_or(state_name IN (SELECT store_state FROM stores)), false) AS same_state
FROM customer_accounts JOIN addresses USING (customer_id)
GROUP BY customer_id, account_number
HAVING same_city OR same_state
