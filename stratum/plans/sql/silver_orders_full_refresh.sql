SELECT * EXCLUDE (rn), {build_orders} AS processed_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY updated_timestamp DESC NULLS LAST, synced_at DESC NULLS LAST, {ties}) AS rn
    FROM bronze_orders
)
WHERE rn = 1
