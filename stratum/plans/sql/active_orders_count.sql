SELECT count(*) FILTER (WHERE is_active = 'Y') AS active_orders FROM silver_orders
