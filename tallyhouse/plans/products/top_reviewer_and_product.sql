WITH entries AS (
    SELECT product_id, product_name, unnest(reviews, recursive := true) FROM products
)
(SELECT 'reviewer' AS pick, reviewer AS winner, count(*)::DOUBLE AS score
 FROM entries
 WHERE reviewer IS NOT NULL
 GROUP BY reviewer
 ORDER BY score DESC, winner
 LIMIT 1)
UNION ALL
(SELECT 'product', product_name AS winner, avg(rating) AS score
 FROM entries
 WHERE rating IS NOT NULL AND product_name IS NOT NULL
   AND strftime(created_on, '%Y-%m') = '2020-02'
 GROUP BY product_id, product_name
 ORDER BY score DESC, winner
 LIMIT 1)
