SELECT * FROM snapshot_customers
