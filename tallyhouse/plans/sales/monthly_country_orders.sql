SELECT strftime(order_date, '%Y-%m') AS order_month, country,
       count(*) AS order_count,
       count(*) FILTER (order_status = 'approved') AS approved_count,
       coalesce(sum(total_due), 0) AS total_amount,
       coalesce(sum(total_due) FILTER (order_status = 'approved'), 0) AS approved_amount
FROM order_headers LEFT JOIN addresses ON address_id = ship_to_address_id
GROUP BY ALL
