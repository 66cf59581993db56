WITH calendar AS (
    SELECT unnest(range(make_date(y, 1, 1), make_date(y + 1, 1, 1), INTERVAL 1 DAY))::DATE AS d
    FROM (SELECT DISTINCT year(order_date) AS y FROM order_headers)
)
SELECT strftime(d, '%Y%m%d')::INTEGER AS sk_date, d AS key_date, d AS date,
       day(d)::INTEGER AS calendar_day, month(d)::INTEGER AS calendar_month,
       quarter(d)::INTEGER AS calendar_quarter, year(d)::INTEGER AS calendar_year,
       strftime(d, '%A') AS day_name_long, strftime(d, '%a') AS day_name_short,
       (dayofweek(d) + 1)::INTEGER AS day_number_of_week,
       dayofyear(d)::INTEGER AS day_number_of_year,
       strftime(d, '%d') || if(day(d) // 10 = 1, 'th',
           coalesce(['st', 'nd', 'rd'][day(d) % 10], 'th')) AS day_suffix,
       (count(*) FILTER (dayofyear(d) = 1 OR dayofweek(d) = 0)
           OVER (PARTITION BY year(d) ORDER BY d))::INTEGER AS fiscal_week,
       calendar_month AS fiscal_period, calendar_quarter AS fiscal_quarter,
       calendar_year AS fiscal_year, strftime(d, '%Y%m') AS fiscal_year_period
FROM calendar
