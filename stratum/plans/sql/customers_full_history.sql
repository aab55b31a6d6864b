-- Every landed state per customer and cursor (latest sync wins), valid until
-- the customer's next cursor.
SELECT * EXCLUDE (rn, synced_at),
       updated_timestamp AS valid_from,
       coalesce(lead(updated_timestamp) OVER (PARTITION BY customer_id ORDER BY updated_timestamp),
                TIMESTAMPTZ '9999-12-31 00:00:00+00') AS valid_to
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id, updated_timestamp
        ORDER BY synced_at DESC, {ties}) AS rn
    FROM bronze_customers
    WHERE updated_timestamp IS NOT NULL
)
WHERE rn = 1
