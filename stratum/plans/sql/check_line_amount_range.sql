SELECT order_item_id, quantity, line_amount FROM fact_order_items WHERE line_amount < 0
