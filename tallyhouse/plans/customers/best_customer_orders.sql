WITH best AS (
    SELECT customer_id, sum(total_due) AS total_spent
    FROM order_headers
    GROUP BY ALL
    ORDER BY total_spent DESC NULLS LAST, customer_id
    LIMIT 1
)
SELECT order_id, customer_id, order_date, total_due, total_spent
FROM order_headers JOIN best USING (customer_id)
