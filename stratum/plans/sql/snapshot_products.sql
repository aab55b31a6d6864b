SELECT * FROM snapshot_products
