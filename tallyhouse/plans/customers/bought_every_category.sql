SELECT customer_id, count(DISTINCT category) AS categories
FROM order_lines JOIN order_headers USING (order_id) JOIN products USING (product_id)
WHERE category IS NOT NULL
GROUP BY customer_id
HAVING categories = (SELECT count(DISTINCT category) FROM products)
