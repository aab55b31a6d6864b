-- The keyed silver table after applying every sync run of one landing table
-- in ascending order: the first run keeps every row, later runs keep rows whose
-- cursor is above the greatest cursor of all earlier runs, and the newest kept
-- row per key wins. Each row is stamped with the sync time of its run.
-- Placeholders: {landing} {key} {columns} {ties}
SELECT {columns}, synced_at AS processed_at
FROM (
    SELECT l.*,
           row_number() OVER (
               PARTITION BY l.{key}
               ORDER BY l.updated_timestamp DESC NULLS LAST, l.synced_at DESC NULLS LAST, {ties}
           ) AS rn
    FROM {landing} l
    JOIN (
        SELECT synced_at,
               row_number() OVER (ORDER BY synced_at) = 1 AS first_run,
               coalesce(
                   max(run_max) OVER (ORDER BY synced_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                   TIMESTAMPTZ '1900-01-01 00:00:00+00'
               ) AS mark
        FROM (
            SELECT synced_at, max(updated_timestamp) AS run_max
            FROM {landing}
            WHERE synced_at IS NOT NULL
            GROUP BY synced_at
        )
    ) r ON l.synced_at = r.synced_at
    WHERE r.first_run OR coalesce(l.updated_timestamp > r.mark, false)
)
WHERE rn = 1
