WITH seen AS (
    SELECT *, row_number() OVER past = 1 AS is_new,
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
    WHERE is_new OR (email_promotion <> coalesce(previous, -1))
)
SELECT row_number() OVER (ORDER BY v.start_date, person_id) AS history_sk,
       person_id, newest.first_name, newest.last_name, v.email_promotion, v.start_date, v.end_date
FROM versions v JOIN versions newest USING (person_id)
WHERE newest.end_date IS NULL
