WITH entries AS (
    SELECT product_id, product_name, category, unnest(offers, recursive := true) FROM products
), vendors AS (
    SELECT vendor_code, min(vendor_name) AS vendor_name,
           count(DISTINCT product_id) AS vendor_products,
           count(DISTINCT category) AS vendor_categories
    FROM entries
    GROUP BY vendor_code
)
SELECT DISTINCT vendor_code, vendors.vendor_name, product_id, product_name, category,
       vendor_products, vendor_categories
FROM entries JOIN vendors USING (vendor_code)
