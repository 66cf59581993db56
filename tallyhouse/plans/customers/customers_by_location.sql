SELECT address_id, customer_id, account_number, city, country_code,
       coalesce(city IN ('Berlin', 'London'), false) AS in_cities,
       coalesce(country_code IN ('UK', 'US'), false) AS in_countries
FROM addresses JOIN customer_accounts USING (customer_id)
WHERE in_cities OR in_countries
