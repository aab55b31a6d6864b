SELECT order_id, count(order_item_id) AS n_items FROM fact_orders GROUP BY order_id
