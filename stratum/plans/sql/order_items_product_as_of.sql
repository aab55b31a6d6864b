SELECT f.order_item_id, f.order_id, f.product_id, o.order_timestamp,
       v.product_name, v.category, v.price, v.valid_from
FROM fact_order_items f
LEFT JOIN silver_orders o ON f.order_id = o.order_id
LEFT JOIN snapshot_products v
       ON f.product_id = v.product_id
      AND v.valid_from <= o.order_timestamp AND o.order_timestamp < v.valid_to
