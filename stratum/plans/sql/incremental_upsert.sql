-- Orders silver as of the split, then all later landed rows as one batch:
-- rows above the previous table's mark, newest per key, replace or insert.
-- Placeholders: {ties} {build_orders}
WITH batch AS (
    SELECT * FROM bronze_orders
    WHERE synced_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00'
      AND updated_timestamp > (
          SELECT coalesce(max(updated_timestamp), TIMESTAMPTZ '1900-01-01 00:00:00+00')
          FROM orders_before_split)
), winners AS (
    SELECT * EXCLUDE (rn), {build_orders} AS processed_at FROM (
        SELECT *, row_number() OVER (
            PARTITION BY order_id
            ORDER BY updated_timestamp DESC NULLS LAST, synced_at DESC NULLS LAST, {ties}) AS rn
        FROM batch)
    WHERE rn = 1
)
SELECT * FROM orders_before_split p
WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.order_id IS NOT DISTINCT FROM p.order_id)
UNION ALL
SELECT * FROM winners
