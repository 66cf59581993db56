SELECT person_id, first_name, last_name, email_promotion
FROM person_extracts
QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY extracted_at) = 1
