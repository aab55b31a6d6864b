SELECT order_id, product_id, employee_id, store_id, order_item_id, customer_id
FROM wide_orders
WHERE order_id IS NULL OR product_id IS NULL OR employee_id IS NULL
   OR store_id IS NULL OR order_item_id IS NULL OR customer_id IS NULL
