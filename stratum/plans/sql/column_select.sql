SELECT order_id, customer_id, store_id, total_amount FROM silver_orders
