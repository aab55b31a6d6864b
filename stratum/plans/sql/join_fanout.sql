SELECT o.order_id, o.store_id, e.employee_id, e.job_title
FROM silver_orders o LEFT JOIN silver_employees e ON o.store_id = e.store_id
