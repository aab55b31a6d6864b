-- A day is missed when no table has a row of a sync on it; the sync planned for a day
-- would have copied the changes of the 24 hours before 11:00.
WITH landed AS (
    SELECT synced_at, updated_timestamp FROM bronze_customers
    UNION ALL SELECT synced_at, updated_timestamp FROM bronze_stores
    UNION ALL SELECT synced_at, updated_timestamp FROM bronze_products
    UNION ALL SELECT synced_at, updated_timestamp FROM bronze_employees
    UNION ALL SELECT synced_at, updated_timestamp FROM bronze_orders
    UNION ALL SELECT synced_at, updated_timestamp FROM bronze_order_items
), syncs AS (
    SELECT DISTINCT synced_at, CAST(synced_at AT TIME ZONE 'UTC' AS DATE) AS day FROM landed
), calendar AS (
    SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS missed_day FROM syncs
), missed AS (
    SELECT missed_day, (SELECT min(synced_at) FROM syncs WHERE day > missed_day) AS next_sync
    FROM calendar WHERE missed_day NOT IN (SELECT day FROM syncs)
)
SELECT missed_day, next_sync, count(updated_timestamp) AS delayed_rows
FROM missed LEFT JOIN landed
  ON synced_at = next_sync
 AND updated_timestamp AT TIME ZONE 'UTC' > missed_day - INTERVAL 13 HOUR
 AND updated_timestamp AT TIME ZONE 'UTC' <= missed_day + INTERVAL 11 HOUR
GROUP BY missed_day, next_sync
