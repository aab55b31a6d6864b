-- Orders silver from the sync runs before the split. Placeholders: {replay}
orders_before_split AS ({replay})
