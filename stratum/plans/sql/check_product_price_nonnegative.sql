SELECT product_id, price FROM silver_products WHERE NOT (price >= 0)
