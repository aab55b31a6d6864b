-- Keys landed on several rows; versions counts distinct cursors, NULL as one.
SELECT 'customers' AS table_name, customer_id AS record_id, count(*) AS n,
       count(DISTINCT updated_timestamp) + max(CASE WHEN updated_timestamp IS NULL THEN 1 ELSE 0 END) AS versions
FROM bronze_customers GROUP BY customer_id HAVING count(*) > 1
UNION ALL SELECT 'stores', store_id, count(*), count(DISTINCT updated_timestamp) + max(CASE WHEN updated_timestamp IS NULL THEN 1 ELSE 0 END)
FROM bronze_stores GROUP BY store_id HAVING count(*) > 1
UNION ALL SELECT 'products', product_id, count(*), count(DISTINCT updated_timestamp) + max(CASE WHEN updated_timestamp IS NULL THEN 1 ELSE 0 END)
FROM bronze_products GROUP BY product_id HAVING count(*) > 1
UNION ALL SELECT 'employees', employee_id, count(*), count(DISTINCT updated_timestamp) + max(CASE WHEN updated_timestamp IS NULL THEN 1 ELSE 0 END)
FROM bronze_employees GROUP BY employee_id HAVING count(*) > 1
UNION ALL SELECT 'orders', order_id, count(*), count(DISTINCT updated_timestamp) + max(CASE WHEN updated_timestamp IS NULL THEN 1 ELSE 0 END)
FROM bronze_orders GROUP BY order_id HAVING count(*) > 1
UNION ALL SELECT 'order_items', order_item_id, count(*), count(DISTINCT updated_timestamp) + max(CASE WHEN updated_timestamp IS NULL THEN 1 ELSE 0 END)
FROM bronze_order_items GROUP BY order_item_id HAVING count(*) > 1
