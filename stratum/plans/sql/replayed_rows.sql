-- Per sync, its rows and the copies of rows already landed in the same or an
-- earlier sync. Placeholders: {landing} {name} {columns_wo_sync}
WITH copies AS (
    SELECT {columns_wo_sync}, synced_at, count(*) AS copies
    FROM {landing} GROUP BY ALL
), flagged AS (
    SELECT synced_at, copies,
           copies - CASE WHEN synced_at = min(synced_at) OVER (PARTITION BY {columns_wo_sync}) THEN 1 ELSE 0 END AS replays
    FROM copies
)
SELECT '{name}' AS table_name, synced_at, sum(copies) AS rows, sum(replays) AS replays
FROM flagged GROUP BY synced_at HAVING sum(replays) > 0
