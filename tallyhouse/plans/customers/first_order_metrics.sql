WITH dated AS (
    SELECT customer_id, wanted_date, order_date::DATE AS order_day,
           min(order_date::DATE) OVER (PARTITION BY customer_id) AS first_day
    FROM order_headers
), totals AS (
    SELECT count(*) FILTER (order_day = first_day) AS first_orders,
           count(*) FILTER (order_day = first_day AND wanted_date = first_day) AS immediate_orders,
           count(DISTINCT customer_id) AS customers,
           count(DISTINCT customer_id) FILTER (order_day = first_day + 1) AS returning_customers
    FROM dated
)
SELECT first_orders, immediate_orders,
       ((20000 * immediate_orders + first_orders) // nullif(2 * first_orders, 0) * 0.01)
           ::DECIMAL(5, 2) AS immediate_percent,
       customers, returning_customers,
       ((200 * returning_customers + customers) // nullif(2 * customers, 0) * 0.01)
           ::DECIMAL(3, 2) AS retention
FROM totals
