SELECT product_id, product_name,
       row_number() OVER (ORDER BY product_name NULLS FIRST, product_id) AS name_rank,
       CASE WHEN product_name[1] IN ('A', 'a') THEN row_number() OVER (
           PARTITION BY product_name[1] IN ('A', 'a') ORDER BY product_name, product_id
       ) END AS prefix_rank
FROM products
