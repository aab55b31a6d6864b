SELECT 'orders.customer_id' AS reference, o.order_id AS child_id, o.customer_id AS missing_id
FROM silver_orders o WHERE o.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.customer_id = o.customer_id)
UNION ALL
SELECT 'orders.store_id', o.order_id, o.store_id FROM silver_orders o WHERE o.store_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM silver_stores s WHERE s.store_id = o.store_id)
UNION ALL
SELECT 'employees.store_id', e.employee_id, e.store_id FROM silver_employees e WHERE e.store_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM silver_stores s WHERE s.store_id = e.store_id)
UNION ALL
SELECT 'order_items.order_id', i.order_item_id, i.order_id FROM silver_order_items i WHERE i.order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM silver_orders o WHERE o.order_id = i.order_id)
UNION ALL
SELECT 'order_items.product_id', i.order_item_id, i.product_id FROM silver_order_items i WHERE i.product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM silver_products p WHERE p.product_id = i.product_id)
