WITH daily AS (
    SELECT order_date::DATE AS order_day, sum(total_due) AS revenue FROM order_headers GROUP BY ALL
), moving AS (
    SELECT order_day, sum(revenue) OVER week AS amount, count(revenue) OVER week AS n
    FROM daily
    WINDOW week AS (ORDER BY order_day ROWS 6 PRECEDING)
    QUALIFY row_number() OVER (ORDER BY order_day) >= 7
)
SELECT order_day, amount,
       (sign(amount) * (((abs(amount) * 10000)::HUGEINT + 50 * n) // nullif(100 * n, 0)))::BIGINT
           * 0.01::DECIMAL(19, 2) AS average_amount
FROM moving
