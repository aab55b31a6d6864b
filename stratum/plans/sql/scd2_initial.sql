-- One open version per customer of silver as of the split.
SELECT * EXCLUDE (synced_at),
       md5(concat_ws('|', CAST(customer_id AS VARCHAR),
           coalesce(strftime(updated_timestamp, '%Y-%m-%d %H:%M:%S.%f'), ''))) AS scd_id,
       updated_timestamp AS scd_updated_at, updated_timestamp AS valid_from,
       TIMESTAMPTZ '9999-12-31 00:00:00+00' AS valid_to
FROM customers_before_split
