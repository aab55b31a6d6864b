SELECT * FROM snapshot_employees
