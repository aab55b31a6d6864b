SELECT order_id, customer_id, updated_timestamp FROM silver_orders WHERE order_id IS NULL
