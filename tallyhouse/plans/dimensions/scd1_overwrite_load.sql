SELECT person_id,
       first(first_name ORDER BY extracted_at) AS first_name,
       first(last_name ORDER BY extracted_at) AS last_name,
       CASE WHEN first(email_promotion ORDER BY extracted_at) IS NOT NULL
            THEN arg_max(email_promotion, extracted_at) END AS email_promotion
FROM person_extracts
GROUP BY person_id
