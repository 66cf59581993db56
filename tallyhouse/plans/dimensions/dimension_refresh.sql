WITH seen AS (
    SELECT *, row_number() OVER past = 1 AS is_new,
           first_value(email_promotion) OVER past AS opening,
           last_value(email_promotion IGNORE NULLS) OVER past AS previous
    FROM (SELECT DISTINCT * FROM person_extracts)
    WINDOW past AS (
        PARTITION BY person_id ORDER BY extracted_at
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
), counts AS (
    SELECT extracted_at, scd_type, count(*) AS people, count(*) FILTER (is_new) AS new_keys,
           count(*) FILTER (NOT is_new AND CASE scd_type
               WHEN 0 THEN false
               WHEN 4 THEN email_promotion <> coalesce(previous, -1)
               ELSE opening IS NOT NULL AND email_promotion <> previous END) AS changed_keys
    FROM (SELECT *, unnest([0, 1, 2, 3, 4, 6]) AS scd_type FROM seen)
    GROUP BY extracted_at, scd_type
)
SELECT extracted_at, scd_type, new_keys, changed_keys,
       people - new_keys - changed_keys AS unchanged_keys,
       (sum(new_keys + if(scd_type IN (2, 4, 6), changed_keys, 0))
           OVER (PARTITION BY scd_type ORDER BY extracted_at))::BIGINT AS total_rows
FROM counts
