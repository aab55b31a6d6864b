-- Per sync run: rows read and skipped, keys inserted and replaced, mark after.
-- Placeholders: {landing} {key} {runs} {name} {ties}
WITH marked AS (
    SELECT l.*, r.first_run OR coalesce(l.updated_timestamp > r.mark, false) AS kept
    FROM {landing} l JOIN ({runs}) r ON l.synced_at = r.synced_at
), writes AS (
    SELECT {key}, synced_at FROM (
        SELECT {key}, synced_at, row_number() OVER (
            PARTITION BY {key}, synced_at ORDER BY updated_timestamp DESC NULLS LAST, {ties}) AS rn
        FROM marked WHERE kept
    ) WHERE rn = 1
), flagged AS (
    SELECT synced_at, lag(synced_at) OVER (PARTITION BY {key} ORDER BY synced_at) IS NULL AS new_key
    FROM writes
), per_run AS (
    SELECT synced_at, count(*) FILTER (WHERE new_key) AS inserted, count(*) FILTER (WHERE NOT new_key) AS replaced
    FROM flagged GROUP BY synced_at
), read AS (
    SELECT synced_at, count(*) AS rows_read, count(*) FILTER (WHERE NOT kept) AS rows_skipped
    FROM marked GROUP BY synced_at
)
SELECT '{name}' AS table_name, rd.synced_at, rd.rows_read, rd.rows_skipped,
       coalesce(p.inserted, 0) AS inserted, coalesce(p.replaced, 0) AS replaced, r.mark_after
FROM read rd
LEFT JOIN per_run p ON rd.synced_at = p.synced_at
LEFT JOIN ({runs}) r ON rd.synced_at = r.synced_at
