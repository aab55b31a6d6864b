SELECT * FROM silver_employees
