WITH sellers AS (
    SELECT e.employee_id, e.first_name, e.last_name,
           count(*) AS order_count, sum(o.total_due) AS total_sales,
           count(*) FILTER (c.account_number BETWEEN 'A' AND 'AO') AS range_orders
    FROM order_headers o
    JOIN employees e ON e.employee_id = o.salesperson_id
    LEFT JOIN customer_accounts c USING (customer_id)
    GROUP BY ALL
)
SELECT employee_id, first_name || ' ' || last_name AS salesperson_name,
       order_count, total_sales, range_orders,
       (sum(order_count) OVER namesakes)::BIGINT AS name_orders,
       sum(total_sales) OVER namesakes AS name_sales,
       coalesce(name_sales > 1000000, false) AS is_top
FROM sellers
WINDOW namesakes AS (PARTITION BY first_name, last_name)
