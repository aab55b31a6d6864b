SELECT *, {build_stores} AS processed_at FROM bronze_stores
