WITH listed AS (
    SELECT occupation, last_name,
           row_number() OVER (PARTITION BY occupation ORDER BY last_name NULLS FIRST) AS row_no
    FROM customer_accounts
    WHERE occupation IN ('Doctor', 'Professor', 'Singer', 'Actor')
)
SELECT row_no,
       any_value(last_name) FILTER (occupation = 'Doctor') AS doctor,
       any_value(last_name) FILTER (occupation = 'Professor') AS professor,
       any_value(last_name) FILTER (occupation = 'Singer') AS singer,
       any_value(last_name) FILTER (occupation = 'Actor') AS actor
FROM listed
GROUP BY row_no
