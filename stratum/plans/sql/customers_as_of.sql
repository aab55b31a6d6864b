SELECT customer_id, first_name, last_name, email, phone, city, province, country,
       created_timestamp, updated_timestamp, is_active, valid_from, valid_to
FROM snapshot_customers
WHERE valid_from <= TIMESTAMPTZ '2025-07-01 00:00:00+00'
  AND TIMESTAMPTZ '2025-07-01 00:00:00+00' < valid_to
