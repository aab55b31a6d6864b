SELECT o.order_id, o.store_id,
       (SELECT count(*) FROM silver_order_items i WHERE i.order_id = o.order_id) AS lines,
       (SELECT count(*) FROM silver_employees e WHERE e.store_id = o.store_id) AS store_employees,
       (SELECT count(*) FROM wide_orders w WHERE w.order_id = o.order_id) AS wide_rows
FROM silver_orders o
