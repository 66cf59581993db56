WITH totals AS (
    SELECT a.country, sum(o.total_due) AS total_sales
    FROM order_headers o JOIN addresses a ON a.address_id = o.ship_to_address_id
    WHERE a.country IS NOT NULL
    GROUP BY ALL
)
SELECT country, total_sales,
       row_number() OVER (ORDER BY total_sales DESC NULLS LAST, country) AS sales_rank,
       sales_rank <= 10 AS in_top_ten,
       (SELECT sum(total_due) FROM order_headers) AS company_revenue
FROM totals
