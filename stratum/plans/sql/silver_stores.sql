SELECT * FROM silver_stores
