WITH seen AS (
    SELECT *, row_number() OVER past = 1 AS is_new,
           first_value(email_promotion) OVER past AS opening,
           last_value(email_promotion IGNORE NULLS) OVER past AS previous
    FROM (SELECT DISTINCT * FROM person_extracts)
    WINDOW past AS (
        PARTITION BY person_id ORDER BY extracted_at
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
), versions AS (
    SELECT *, extracted_at AS start_date,
           lead(extracted_at) OVER (PARTITION BY person_id ORDER BY extracted_at) AS end_date
    FROM seen
    WHERE is_new OR (opening IS NOT NULL AND email_promotion <> previous)
)
SELECT line_id, order_id, strftime(order_date, '%Y%m%d')::INTEGER AS sk_date,
       customer_id, c.person_id, v.start_date AS version_start, v.email_promotion,
       product_id, qty, line_total
FROM order_lines
JOIN order_headers USING (order_id)
LEFT JOIN customer_accounts c USING (customer_id)
ASOF LEFT JOIN versions v ON c.person_id = v.person_id AND order_date >= v.start_date
