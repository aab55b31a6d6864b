SELECT * FROM fact_orders_per_order
