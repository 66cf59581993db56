WITH changes AS (
    SELECT *, start_date <= DATE '2019-08-16' AS in_force
    FROM (SELECT product_id, unnest(price_periods, recursive := true) FROM products)
    WHERE start_date IS NOT NULL AND price IS NOT NULL
)
SELECT product_id, if(in_force, c.price, 10) AS price, if(in_force, start_date, NULL) AS changed_on
FROM changes c
QUALIFY row_number() OVER (
    PARTITION BY product_id ORDER BY in_force DESC, start_date DESC, c.price DESC
) = 1
