WITH cities AS (
    SELECT store_city FROM customer_accounts GROUP BY 1 HAVING count(DISTINCT store_id) > 2
), states AS (
    SELECT store_state FROM customer_accounts GROUP BY 1 HAVING count(DISTINCT store_id) > 5
), flags AS (
    SELECT customer_id,
           coalesce(bool_or(city IN (FROM cities)), false) AS dense_city,
           coalesce(bool_or(state_name IN (FROM states)), false) AS dense_state
    FROM customer_accounts JOIN addresses USING (customer_id)
    GROUP BY customer_id
)
SELECT order_id, customer_id, order_date, total_due, dense_city, dense_state
FROM order_headers JOIN flags USING (customer_id)
WHERE dense_city OR dense_state
