SELECT
    '{name}' AS table_name,
    newest.record_id,
    CASE WHEN s.{key} IS NULL THEN 'added' ELSE 'advanced' END AS change,
    s.updated_timestamp AS old_updated_timestamp,
    newest.updated_timestamp AS new_updated_timestamp
FROM (
    SELECT {key} AS record_id, max(updated_timestamp) AS updated_timestamp FROM {landing} GROUP BY {key}
) AS newest
LEFT JOIN {silver} AS s ON s.{key} = newest.record_id
WHERE s.{key} IS NULL OR s.updated_timestamp IS DISTINCT FROM newest.updated_timestamp
