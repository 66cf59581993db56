SELECT product_id, product_name FROM products ANTI JOIN order_lines USING (product_id)
