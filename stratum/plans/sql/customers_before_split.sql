-- Customers silver from the sync runs before the split. Placeholders: {replay}
customers_before_split AS ({replay})
