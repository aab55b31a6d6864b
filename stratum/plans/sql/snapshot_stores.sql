SELECT * FROM snapshot_stores
