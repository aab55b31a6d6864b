WITH staff AS (
    SELECT store_id, count(*) AS employees, count(*) FILTER (WHERE is_active = 'Y') AS active_employees
    FROM dim_employees WHERE store_id IS NOT NULL GROUP BY store_id
), known AS (SELECT DISTINCT store_id FROM dim_stores)
SELECT coalesce(s.store_id, k.store_id) AS store_id,
       coalesce(s.employees, 0) AS employees,
       coalesce(s.active_employees, 0) AS active_employees,
       k.store_id IS NOT NULL AS store_known
FROM staff s FULL OUTER JOIN known k ON s.store_id = k.store_id
