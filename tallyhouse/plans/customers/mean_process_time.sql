WITH durations AS (
    SELECT user_id,
           epoch_us(max(ts) FILTER (event_type = 'purchase'))
               - epoch_us(max(ts) FILTER (event_type = 'view')) AS micros
    FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY user_id, ts::DATE
), totals AS (
    SELECT user_id, count(micros) AS n, sum(micros)::BIGINT AS total FROM durations GROUP BY ALL
)
SELECT user_id, n AS processes,
       (sign(total) * ((abs(total) + 500 * n) // nullif(1000 * n, 0)) * 0.001)::DECIMAL(12, 3)
           AS mean_seconds
FROM totals
