SELECT CAST(coalesce((SELECT sum(total_amount) FROM fact_orders_per_order), 0) AS DECIMAL(22,2)) AS per_order_total,
       CAST(coalesce((SELECT sum(total_amount) FROM fact_orders), 0) AS DECIMAL(22,2)) AS fanned_out_total,
       (SELECT count(*) FROM fact_orders_per_order) AS orders,
       (SELECT count(*) FROM fact_orders) AS fanned_out_rows
