-- Landed rows a later run's mark filter dropped. Placeholders: {landing} {key} {runs} {name}
SELECT '{name}' AS table_name, l.{key} AS record_id, l.updated_timestamp, l.synced_at, r.mark,
       CASE WHEN l.updated_timestamp IS NULL THEN 'null_cursor' ELSE 'not_after_mark' END AS reason
FROM {landing} l JOIN ({runs}) r ON l.synced_at = r.synced_at
WHERE NOT r.first_run AND NOT coalesce(l.updated_timestamp > r.mark, false)
