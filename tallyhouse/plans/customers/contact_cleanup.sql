-- DuckDB maps case one letter to one letter, so the two common longer mappings are spelt out.
SELECT customer_id,
       upper(replace(first_name[1], 'ß', 'SS'))
           || lower(replace(first_name[2:], 'İ', 'i' || chr(775))) AS first_name,
       upper(replace(last_name[1], 'ß', 'SS'))
           || lower(replace(last_name[2:], 'İ', 'i' || chr(775))) AS last_name,
       coalesce(regexp_full_match(email, '[A-Za-z][A-Za-z0-9_.-]*@example\.com'), false)
           AS email_valid
FROM customer_accounts
