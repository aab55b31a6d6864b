WITH {earlier},
stored AS (SELECT * EXCLUDE (obt_b_processed_at) FROM ({wide})),
updated AS (SELECT * EXCLUDE (obt_b_processed_at) FROM wide_orders),
changed AS (
    (SELECT * FROM updated EXCEPT ALL SELECT * FROM stored)
    UNION ALL
    (SELECT * FROM stored EXCEPT ALL SELECT * FROM updated)
)
SELECT order_id, count(*) AS wide_rows, order_id IN (SELECT order_id FROM changed) AS refreshed
FROM updated
GROUP BY order_id
