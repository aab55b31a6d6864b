SELECT employee_id, job_title, is_active FROM dim_employees WHERE store_id IS NULL
