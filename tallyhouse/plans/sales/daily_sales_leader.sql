WITH daily AS (
    SELECT order_date::DATE AS order_day, salesperson_id, count(*) AS taken
    FROM order_headers
    WHERE salesperson_id IS NOT NULL
    GROUP BY ALL
), leaders AS (
    SELECT order_day, count(*) OVER (PARTITION BY order_day) AS salespeople,
           salesperson_id AS leader_id, taken AS leader_orders
    FROM daily
    QUALIFY row_number() OVER (PARTITION BY order_day ORDER BY taken DESC, salesperson_id) = 1
)
SELECT leaders.*, first_name || ' ' || last_name AS leader_name
FROM leaders JOIN employees ON employee_id = leader_id
