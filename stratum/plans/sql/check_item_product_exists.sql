SELECT f.order_item_id, f.product_id FROM fact_order_items f
WHERE f.product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_products d WHERE d.product_id = f.product_id)
