SELECT * FROM silver_orders WHERE is_active = 'Y'
