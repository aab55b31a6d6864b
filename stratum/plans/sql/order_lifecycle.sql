SELECT *, floor((epoch_us(delivered_at) - epoch_us(created_at)) / 1000000)::BIGINT AS delivery_seconds
FROM (
    SELECT
        order_id,
        min(created_timestamp) AS created_at,
        min(updated_timestamp) FILTER (upper(trim(order_status)) = 'PLACED') AS placed_at,
        min(updated_timestamp) FILTER (upper(trim(order_status)) = 'SHIPPED') AS shipped_at,
        min(updated_timestamp) FILTER (upper(trim(order_status)) = 'DELIVERED') AS delivered_at,
        min(updated_timestamp) FILTER (upper(trim(order_status)) = 'COMPLETED') AS completed_at,
        min(updated_timestamp) FILTER (upper(trim(order_status)) = 'CANCELLED') AS cancelled_at,
        min(updated_timestamp) FILTER (upper(trim(order_status)) = 'RETURNED') AS returned_at
    FROM bronze_orders
    GROUP BY order_id
)
