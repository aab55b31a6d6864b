-- Age of each landing table's newest change at the latest sync, graded
-- against a 24 hour warning and a 48 hour error threshold.
WITH newest AS (
    SELECT 'customers' AS table_name, max(updated_timestamp) AS newest FROM bronze_customers
    UNION ALL SELECT 'stores', max(updated_timestamp) FROM bronze_stores
    UNION ALL SELECT 'products', max(updated_timestamp) FROM bronze_products
    UNION ALL SELECT 'employees', max(updated_timestamp) FROM bronze_employees
    UNION ALL SELECT 'orders', max(updated_timestamp) FROM bronze_orders
    UNION ALL SELECT 'order_items', max(updated_timestamp) FROM bronze_order_items
), aged AS (
    SELECT table_name, newest, epoch_us({build_all}) - epoch_us(newest) AS age_us FROM newest
)
SELECT table_name, newest, CAST(floor(age_us / 1000000) AS BIGINT) AS age_seconds,
       CASE WHEN newest IS NULL OR age_us > CAST(48 AS BIGINT) * 3600 * 1000000 THEN 'error'
            WHEN age_us > CAST(24 AS BIGINT) * 3600 * 1000000 THEN 'warn'
            ELSE 'pass' END AS status
FROM aged
