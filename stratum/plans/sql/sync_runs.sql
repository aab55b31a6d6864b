-- One row per sync run of a landing table with the mark before and after it.
-- Placeholders: {landing}
SELECT synced_at,
       row_number() OVER (ORDER BY synced_at) = 1 AS first_run,
       coalesce(max(run_max) OVER (ORDER BY synced_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                TIMESTAMPTZ '1900-01-01 00:00:00+00') AS mark,
       coalesce(max(run_max) OVER (ORDER BY synced_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                TIMESTAMPTZ '1900-01-01 00:00:00+00') AS mark_after
FROM (SELECT synced_at, max(updated_timestamp) AS run_max FROM {landing}
      WHERE synced_at IS NOT NULL GROUP BY synced_at)
