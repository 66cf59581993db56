WITH periods AS (
    FROM (SELECT product_id, unnest(price_periods, recursive := true) FROM products)
    WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND price IS NOT NULL
), sales AS (
    SELECT product_id, qty, order_date::DATE AS order_day
    FROM order_lines JOIN order_headers USING (order_id)
), totals AS (
    SELECT p.product_id, coalesce(sum(qty), 0)::BIGINT AS units,
           sum(qty * (price * 10000)::HUGEINT) AS worth
    FROM periods p
    LEFT JOIN sales s ON s.product_id = p.product_id AND order_day BETWEEN start_date AND end_date
    GROUP BY ALL
)
SELECT product_id, units,
       coalesce(
           sign(worth * units) * ((abs(worth) + 50 * abs(units)) // nullif(100 * abs(units), 0)), 0
       )::BIGINT * 0.01::DECIMAL(19, 2) AS average_price
FROM totals
