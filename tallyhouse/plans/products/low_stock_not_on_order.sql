SELECT product_id, product_name, stock_qty
FROM products
WHERE stock_qty < 10 AND coalesce(list_sum(purchase_qtys), 0) = 0
