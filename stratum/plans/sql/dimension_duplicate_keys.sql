SELECT 'dim_customers' AS dimension, customer_id AS key_value, count(*) AS n FROM dim_customers GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'dim_stores', store_id, count(*) FROM dim_stores GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'dim_products', product_id, count(*) FROM dim_products GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'dim_employees', employee_id, count(*) FROM dim_employees GROUP BY 2 HAVING count(*) > 1
