SELECT employee_id, count(*) AS n FROM wide_orders GROUP BY employee_id HAVING count(*) > 1
