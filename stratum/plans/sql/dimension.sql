-- A dimension: the newest silver row per key, without the sync column, plus
-- the build stamp. Placeholders: {silver} {key} {ties} {stamp_name} {build}
SELECT * EXCLUDE (synced_at, rn), {build} AS {stamp_name}
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY {key} ORDER BY updated_timestamp DESC NULLS LAST, {ties}) AS rn
    FROM {silver}
)
WHERE rn = 1
