SELECT CAST(date_trunc('month', o.order_timestamp AT TIME ZONE 'UTC') AS DATE) AS month,
       o.store_id,
       lower(trim(p.category)) AS category,
       count(*) AS lines,
       count(DISTINCT i.order_id) AS orders,
       CAST(coalesce(sum(i.quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(i.line_amount), 0) AS DECIMAL(22,2)) AS revenue
FROM fact_order_items i
LEFT JOIN fact_orders_per_order o USING (order_id)
LEFT JOIN dim_products p USING (product_id)
GROUP BY ALL
