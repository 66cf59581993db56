SELECT c.customer_id, c.account_number,
       coalesce(bool_or(p.product_name = 'Tofu'), false) AS bought_tofu,
       coalesce(bool_or(p.product_name = 'Chai' AND a.city = 'London'), false)
           AS bought_chai_in_london
FROM order_lines
JOIN products p USING (product_id)
JOIN order_headers o USING (order_id)
JOIN customer_accounts c ON c.customer_id = o.customer_id
LEFT JOIN addresses a ON a.address_id = o.ship_to_address_id
GROUP BY 1, 2
HAVING bought_tofu OR bought_chai_in_london
