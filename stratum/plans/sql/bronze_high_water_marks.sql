SELECT 'customers' AS table_name, coalesce(max(updated_timestamp), TIMESTAMPTZ '1900-01-01 00:00:00+00') AS high_water_mark, count(*) AS rows FROM bronze_customers
UNION ALL SELECT 'stores', coalesce(max(updated_timestamp), TIMESTAMPTZ '1900-01-01 00:00:00+00'), count(*) FROM bronze_stores
UNION ALL SELECT 'products', coalesce(max(updated_timestamp), TIMESTAMPTZ '1900-01-01 00:00:00+00'), count(*) FROM bronze_products
UNION ALL SELECT 'employees', coalesce(max(updated_timestamp), TIMESTAMPTZ '1900-01-01 00:00:00+00'), count(*) FROM bronze_employees
UNION ALL SELECT 'orders', coalesce(max(updated_timestamp), TIMESTAMPTZ '1900-01-01 00:00:00+00'), count(*) FROM bronze_orders
UNION ALL SELECT 'order_items', coalesce(max(updated_timestamp), TIMESTAMPTZ '1900-01-01 00:00:00+00'), count(*) FROM bronze_order_items
