WITH changes AS (
    SELECT * FROM (SELECT DISTINCT * FROM person_extracts)
    WINDOW own AS (PARTITION BY person_id ORDER BY extracted_at)
    QUALIFY row_number() OVER own = 1
        OR first_name IS DISTINCT FROM lag(first_name) OVER own
        OR last_name IS DISTINCT FROM lag(last_name) OVER own
        OR email_promotion IS DISTINCT FROM lag(email_promotion) OVER own
)
SELECT row_number() OVER (ORDER BY extracted_at, person_id) AS person_sk,
       person_id, first_name, last_name, email_promotion, extracted_at AS start_date,
       lead(extracted_at) OVER own AS end_date, lead(extracted_at) OVER own IS NULL AS is_current
FROM changes
WINDOW own AS (PARTITION BY person_id ORDER BY extracted_at)
