SELECT * FROM fact_orders WHERE order_id = (SELECT max(order_id) FROM silver_orders)
