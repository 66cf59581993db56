WITH facts AS (
    SELECT product_id, qty AS sold, line_total, NULL AS seq, NULL AS asked FROM order_lines
    UNION ALL
    SELECT DISTINCT product_id, NULL, NULL, seq, qty
    FROM order_requests
    WHERE request_type = 'insert'
)
SELECT category, subcategory,
       coalesce(sum(sold), 0)::BIGINT AS sold_units, coalesce(sum(line_total), 0) AS sold_amount,
       count(seq) AS request_count, coalesce(sum(asked), 0)::BIGINT AS requested_units
FROM facts JOIN products USING (product_id)
GROUP BY category, subcategory
HAVING sold_units <> 0 OR sold_amount <> 0 OR request_count <> 0 OR requested_units <> 0
