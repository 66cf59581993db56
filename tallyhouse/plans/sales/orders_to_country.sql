SELECT order_id, order_date, ship_date, order_status, total_due,
       line1, line2, city, state_name, country
FROM order_headers JOIN addresses ON address_id = ship_to_address_id
WHERE country = 'Canada'
