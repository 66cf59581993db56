SELECT c.customer_id, c.account_number, c.first_name || ' ' || c.last_name AS contact_name,
       c.store_name, coalesce(right(c.store_name, 1) IN ('N', 'n'), false) AS store_ends_in_n,
       NOT EXISTS (FROM person_extracts p WHERE p.person_id = c.person_id) AS lacks_contact,
       r.account_number AS referee_account,
       c.referee_id IS DISTINCT FROM 2 AS other_referee
FROM customer_accounts c LEFT JOIN customer_accounts r ON r.customer_id = c.referee_id
