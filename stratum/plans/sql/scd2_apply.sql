-- The split's snapshot, then one snapshot of the current silver customers:
-- an open version closes when the current cursor is greater than its
-- valid_from; new keys open a version; absent keys stay open.
WITH first AS (
    SELECT * EXCLUDE (synced_at),
           md5(concat_ws('|', CAST(customer_id AS VARCHAR),
               coalesce(strftime(updated_timestamp, '%Y-%m-%d %H:%M:%S.%f'), ''))) AS scd_id,
           updated_timestamp AS scd_updated_at, updated_timestamp AS valid_from,
           TIMESTAMPTZ '9999-12-31 00:00:00+00' AS valid_to
    FROM customers_before_split
), cur AS (
    SELECT * EXCLUDE (synced_at) FROM silver_customers
), opened AS (
    SELECT c.*,
           md5(concat_ws('|', CAST(c.customer_id AS VARCHAR),
               coalesce(strftime(c.updated_timestamp, '%Y-%m-%d %H:%M:%S.%f'), ''))) AS scd_id,
           c.updated_timestamp AS scd_updated_at, c.updated_timestamp AS valid_from,
           TIMESTAMPTZ '9999-12-31 00:00:00+00' AS valid_to
    FROM cur c LEFT JOIN first f ON c.customer_id = f.customer_id
    WHERE f.customer_id IS NULL OR coalesce(c.updated_timestamp > f.valid_from, false)
)
SELECT f.* EXCLUDE (valid_to),
       coalesce((SELECT o.valid_from FROM opened o WHERE o.customer_id = f.customer_id),
                f.valid_to) AS valid_to
FROM first f
UNION ALL
SELECT * FROM opened
