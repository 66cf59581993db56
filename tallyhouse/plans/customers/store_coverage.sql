WITH homes AS (
    FROM addresses SEMI JOIN customer_accounts USING (customer_id)
), members AS (
    SELECT 'city' AS area_type, city AS area_name, address_id, NULL AS store_id FROM homes
    UNION ALL SELECT 'state', state_name, address_id, NULL FROM homes
    UNION ALL SELECT 'city', store_city, NULL, store_id FROM customer_accounts
    UNION ALL SELECT 'state', store_state, NULL, store_id FROM customer_accounts
)
SELECT area_type, area_name,
       count(address_id) AS customer_addresses, count(DISTINCT store_id) AS stores
FROM members
WHERE area_name IS NOT NULL
GROUP BY area_type, area_name
HAVING customer_addresses + stores > 0
