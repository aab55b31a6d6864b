WITH lines AS (
    SELECT order_id, sum(line_amount) AS total, count(*) AS lines FROM silver_order_items GROUP BY order_id
)
SELECT o.order_id, o.total_amount, CAST(coalesce(l.total, 0) AS DECIMAL(22,2)) AS lines_total,
       coalesce(l.lines, 0) AS lines
FROM silver_orders o LEFT JOIN lines l ON o.order_id = l.order_id
WHERE o.total_amount IS NULL OR o.total_amount <> coalesce(l.total, 0)
