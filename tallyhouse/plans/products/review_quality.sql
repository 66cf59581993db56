WITH entries AS (
    SELECT product_id, rating,
           sign(rating) * sign(list_position) * (
               (abs(rating::HUGEINT) * 2000000000 + abs(list_position::HUGEINT))
                   // nullif(2 * abs(list_position::HUGEINT), 0)
           ) AS billionths
    FROM (SELECT product_id, unnest(reviews, recursive := true) FROM products)
), totals AS (
    SELECT product_id, count(*) AS review_count, count(*) FILTER (rating < 3) AS poor,
           sum(billionths) AS total, count(billionths) AS n
    FROM entries
    GROUP BY ALL
)
SELECT product_id, review_count,
       ((sign(total) * ((abs(total) + 5000000 * n) // nullif(10000000 * n, 0)))::BIGINT * 0.01)
           ::DECIMAL(12, 2) AS quality,
       ((20000 * poor + review_count) // (2 * review_count) * 0.01)::DECIMAL(5, 2) AS poor_percent
FROM totals
