-- Keys of the four histories with no or several open versions, or with a
-- version ending after (overlap) or before (gap) the next one starts.
WITH versions AS (
    SELECT 'snapshot_customers' AS snapshot, customer_id AS record_id, valid_from, valid_to FROM snapshot_customers
    UNION ALL SELECT 'snapshot_stores', store_id, valid_from, valid_to FROM snapshot_stores
    UNION ALL SELECT 'snapshot_products', product_id, valid_from, valid_to FROM snapshot_products
    UNION ALL SELECT 'snapshot_employees', employee_id, valid_from, valid_to FROM snapshot_employees
), ordered AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY snapshot, record_id ORDER BY valid_from NULLS FIRST) AS next_from
    FROM versions
)
SELECT snapshot, record_id, 'open_count' AS problem FROM ordered
GROUP BY snapshot, record_id
HAVING count(*) FILTER (WHERE valid_to = TIMESTAMPTZ '9999-12-31 00:00:00+00') <> 1
UNION
SELECT snapshot, record_id, 'overlap' FROM ordered WHERE valid_to > next_from
UNION
SELECT snapshot, record_id, 'gap' FROM ordered WHERE valid_to < next_from
