SELECT * FROM snapshot_customers WHERE is_active = 'Y'
