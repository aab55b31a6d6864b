SELECT o.order_id, o.customer_id AS order_customer_id, c.customer_id, c.first_name,
       c.last_name, c.city, o.total_amount
FROM silver_orders o LEFT JOIN silver_customers c ON o.customer_id = c.customer_id
