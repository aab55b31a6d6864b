SELECT * FROM bronze_orders
WHERE updated_timestamp > (
    SELECT coalesce(max(updated_timestamp), TIMESTAMPTZ '1900-01-01 00:00:00+00')
    FROM orders_before_split)
