SELECT 'bronze_customers' AS table_name, count(*) AS rows FROM bronze_customers
UNION ALL SELECT 'bronze_stores', count(*) FROM bronze_stores
UNION ALL SELECT 'bronze_products', count(*) FROM bronze_products
UNION ALL SELECT 'bronze_employees', count(*) FROM bronze_employees
UNION ALL SELECT 'bronze_orders', count(*) FROM bronze_orders
UNION ALL SELECT 'bronze_order_items', count(*) FROM bronze_order_items
UNION ALL SELECT 'silver_customers', count(*) FROM silver_customers
UNION ALL SELECT 'silver_stores', count(*) FROM silver_stores
UNION ALL SELECT 'silver_products', count(*) FROM silver_products
UNION ALL SELECT 'silver_employees', count(*) FROM silver_employees
UNION ALL SELECT 'silver_orders', count(*) FROM silver_orders
UNION ALL SELECT 'silver_order_items', count(*) FROM silver_order_items
UNION ALL SELECT 'wide_orders', count(*) FROM wide_orders
UNION ALL SELECT 'dim_customers', count(*) FROM dim_customers
UNION ALL SELECT 'dim_stores', count(*) FROM dim_stores
UNION ALL SELECT 'dim_products', count(*) FROM dim_products
UNION ALL SELECT 'dim_employees', count(*) FROM dim_employees
UNION ALL SELECT 'order_headers', count(*) FROM order_headers
UNION ALL SELECT 'fact_orders', count(*) FROM fact_orders
UNION ALL SELECT 'fact_order_items', count(*) FROM fact_order_items
UNION ALL SELECT 'fact_orders_per_order', count(*) FROM fact_orders_per_order
