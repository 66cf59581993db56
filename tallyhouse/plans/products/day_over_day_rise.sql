WITH daily AS (
    SELECT product_id, order_date::DATE AS order_day, sum(qty)::BIGINT AS units
    FROM order_lines JOIN order_headers USING (order_id)
    GROUP BY ALL
)
SELECT today.*, prior.units AS previous_units
FROM daily today
JOIN daily prior ON prior.product_id = today.product_id AND prior.order_day = today.order_day - 1
WHERE today.units > prior.units
