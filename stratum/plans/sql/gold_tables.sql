-- Facts and order headers. Placeholders: {build_items} {build_orders} {build_all}
fact_order_items AS (
    SELECT * EXCLUDE (synced_at), {build_items} AS fct_processed_at FROM silver_order_items
),
fact_orders_per_order AS (
    SELECT * EXCLUDE (synced_at), {build_orders} AS fct_processed_at FROM silver_orders
),
fact_orders AS (
    SELECT order_id, order_item_id, product_id, store_id, employee_id, customer_id,
           total_amount, quantity, unit_price, line_amount
    FROM wide_orders
),
order_headers AS (
    SELECT DISTINCT order_id, payment_method, order_status, order_timestamp,
           order_created_timestamp, order_updated_timestamp, order_is_active,
           order_processed_at, obt_b_processed_at, {build_all} AS order_gold_processed_at
    FROM wide_orders
)
