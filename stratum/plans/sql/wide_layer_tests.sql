SELECT check_name, table_name, severity, failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status
FROM (
SELECT 'wide_keys_present' AS check_name, 'wide_orders' AS table_name, 'warn' AS severity,
       count(*) FILTER (WHERE order_id IS NULL OR product_id IS NULL OR employee_id IS NULL
                        OR store_id IS NULL OR order_item_id IS NULL OR customer_id IS NULL) AS failures
FROM wide_orders
UNION ALL
SELECT 'assert_employees_unique', 'wide_orders', 'error', count(*)
FROM (SELECT employee_id FROM wide_orders GROUP BY employee_id HAVING count(*) > 1)
)
