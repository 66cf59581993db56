WITH activity AS (
    SELECT c.customer_id, c.first_name || ' ' || c.last_name AS contact_name,
           count(o.order_id) AS order_count,
           count(o.order_id) FILTER (o.order_id NOT IN (SELECT order_id FROM order_lines))
               AS empty_orders,
           count(*) FILTER (o.order_status = 'shipped') AS shipped, count(o.order_status) AS n
    FROM customer_accounts c LEFT JOIN order_headers o USING (customer_id)
    GROUP BY 1, 2
)
SELECT customer_id, contact_name, order_count, order_count > 0 AS has_ordered, empty_orders,
       (coalesce((200 * shipped + n) // nullif(2 * n, 0), 0) * 0.01)::DECIMAL(3, 2) AS shipped_rate
FROM activity
