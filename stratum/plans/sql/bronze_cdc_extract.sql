-- Source order rows changed after the checkpoint and up to the upper bound.
WITH changed AS (
    SELECT * EXCLUDE (synced_at) FROM bronze_orders
    WHERE updated_timestamp > TIMESTAMPTZ '2025-06-01 00:00:00+00'
      AND updated_timestamp <= TIMESTAMPTZ '2025-06-08 00:00:00+00'
)
SELECT *, (SELECT max(updated_timestamp) FROM changed) AS new_checkpoint FROM changed
