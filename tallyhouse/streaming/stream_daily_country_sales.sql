SELECT order_date::DATE AS order_day, country,
       count(*) AS order_count, coalesce(sum(total_due), 0) AS total_sales
FROM order_headers LEFT JOIN addresses ON address_id = ship_to_address_id
GROUP BY ALL
