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
SELECT row_number() OVER (ORDER BY start_date, person_id) AS person_sk,
       person_id, first_name, last_name, email_promotion,
       start_date, end_date, end_date IS NULL AS is_current
FROM versions
QUALIFY is_current
