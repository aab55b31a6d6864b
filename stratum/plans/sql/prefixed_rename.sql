SELECT customer_id, first_name AS customer_first_name, last_name AS customer_last_name,
       email AS customer_email, city AS customer_city,
       created_timestamp AS customer_created_timestamp,
       updated_timestamp AS customer_updated_timestamp, is_active AS customer_is_active
FROM silver_customers
