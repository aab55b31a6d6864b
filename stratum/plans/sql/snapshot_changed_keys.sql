SELECT customer_id, count(*) AS versions FROM snapshot_customers GROUP BY customer_id HAVING count(*) > 1
