SELECT check_name, table_name, severity, failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status
FROM (
SELECT 'unique_dim_customers_customer_id' AS check_name, 'dim_customers' AS table_name, 'error' AS severity,
       (SELECT count(*) FROM (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
UNION ALL SELECT 'not_null_dim_customers_customer_id', 'dim_customers', 'error', (SELECT count(*) FROM dim_customers WHERE customer_id IS NULL)
UNION ALL SELECT 'unique_dim_stores_store_id', 'dim_stores', 'error',
       (SELECT count(*) FROM (SELECT store_id FROM dim_stores WHERE store_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'not_null_dim_stores_store_id', 'dim_stores', 'error', (SELECT count(*) FROM dim_stores WHERE store_id IS NULL)
UNION ALL SELECT 'unique_dim_products_product_id', 'dim_products', 'error',
       (SELECT count(*) FROM (SELECT product_id FROM dim_products WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'not_null_dim_products_product_id', 'dim_products', 'error', (SELECT count(*) FROM dim_products WHERE product_id IS NULL)
UNION ALL SELECT 'unique_dim_employees_employee_id', 'dim_employees', 'error',
       (SELECT count(*) FROM (SELECT employee_id FROM dim_employees WHERE employee_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'not_null_dim_employees_employee_id', 'dim_employees', 'error', (SELECT count(*) FROM dim_employees WHERE employee_id IS NULL)
UNION ALL SELECT 'not_null_dim_employees_store_id', 'dim_employees', 'error', (SELECT count(*) FROM dim_employees WHERE store_id IS NULL)
UNION ALL SELECT 'unique_fact_order_items_order_item_id', 'fact_order_items', 'error',
       (SELECT count(*) FROM (SELECT order_item_id FROM fact_order_items WHERE order_item_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'not_null_fact_order_items_order_item_id', 'fact_order_items', 'error', (SELECT count(*) FROM fact_order_items WHERE order_item_id IS NULL)
UNION ALL SELECT 'not_null_fact_order_items_order_id', 'fact_order_items', 'error', (SELECT count(*) FROM fact_order_items WHERE order_id IS NULL)
UNION ALL SELECT 'not_null_fact_order_items_product_id', 'fact_order_items', 'error', (SELECT count(*) FROM fact_order_items WHERE product_id IS NULL)
UNION ALL SELECT 'relationships_fact_order_items_product_id', 'fact_order_items', 'error',
       (SELECT count(*) FROM fact_order_items f WHERE f.product_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM dim_products d WHERE d.product_id = f.product_id))
UNION ALL SELECT 'accepted_range_fact_order_items_line_amount', 'fact_order_items', 'error',
       (SELECT count(*) FROM fact_order_items WHERE line_amount < 0)
)
