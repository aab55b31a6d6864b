-- Type-2 history of a silver table snapshotted after every sync run. The
-- states are the rows each run wrote per key; a state opens a version when it
-- is the key's first, or when the key's first state had a cursor and this
-- state's cursor is above all earlier ones. A version ends where the key's
-- next version starts, else at 9999-12-31.
-- Placeholders: {landing} {key} {columns} {ties}
SELECT {columns}, synced_at AS processed_at,
       md5(concat_ws('|', CAST({key} AS VARCHAR),
           coalesce(strftime(updated_timestamp, '%Y-%m-%d %H:%M:%S.%f'), ''))) AS scd_id,
       updated_timestamp AS scd_updated_at,
       updated_timestamp AS valid_from,
       coalesce(lead(updated_timestamp) OVER (PARTITION BY {key} ORDER BY synced_at),
                TIMESTAMPTZ '9999-12-31 00:00:00+00') AS valid_to
FROM (
    SELECT *,
           row_number() OVER (PARTITION BY {key} ORDER BY synced_at) AS k,
           first_value(updated_timestamp) OVER (
               PARTITION BY {key} ORDER BY synced_at
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_cursor,
           max(updated_timestamp) OVER (
               PARTITION BY {key} ORDER BY synced_at
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
    FROM (
        SELECT l.*,
               row_number() OVER (
                   PARTITION BY l.{key}, l.synced_at
                   ORDER BY l.updated_timestamp DESC NULLS LAST, {ties}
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
)
WHERE k = 1 OR (first_cursor IS NOT NULL AND coalesce(updated_timestamp > prior_max, false))
