SELECT DISTINCT product_id, product_name, list_price AS unit_price,
       offer.vendor_code, offer.vendor_name AS company_name, category
FROM (SELECT *, unnest(offers) AS offer FROM products)
WHERE discontinued_date IS NULL AND category IS NOT NULL AND offer.vendor_code IS NOT NULL
