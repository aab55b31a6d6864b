SELECT o.order_id, o.total_amount, i.order_item_id, i.line_amount
FROM silver_orders o LEFT JOIN silver_order_items i ON o.order_id = i.order_id
