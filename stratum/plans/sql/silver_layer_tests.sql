SELECT check_name, table_name, severity, failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status
FROM (
SELECT 'expression_is_true_silver_products_price' AS check_name, 'silver_products' AS table_name,
       'error' AS severity, count(*) FILTER (WHERE NOT (price >= 0)) AS failures
FROM silver_products
UNION ALL
SELECT 'not_null_silver_orders_order_id', 'silver_orders', 'error', count(*) FILTER (WHERE order_id IS NULL)
FROM silver_orders
UNION ALL
SELECT 'unique_silver_orders_order_id', 'silver_orders', 'error', count(*)
FROM (SELECT order_id FROM silver_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)
)
