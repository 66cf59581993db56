SELECT order_id,
       strftime(order_date, '%m/%d/%Y') AS order_date_us,
       strftime(order_date, '%Y%m%d') AS order_date_compact,
       strftime(ship_date, '%m/%d/%Y') AS ship_date_us,
       strftime(ship_date, '%Y%m%d') AS ship_date_compact
FROM order_headers
