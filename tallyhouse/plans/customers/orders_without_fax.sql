WITH faxes AS (
    SELECT customer_id
    FROM (SELECT customer_id, unnest(phones) AS phone FROM customer_accounts)
    WHERE phone.phone_type = 'Fax' AND phone.phone_number IS NOT NULL
)
SELECT order_id, order_date, total_due, customer_id, first_name, last_name
FROM order_headers JOIN customer_accounts USING (customer_id)
WHERE person_id IS NOT NULL AND customer_id NOT IN (FROM faxes)
