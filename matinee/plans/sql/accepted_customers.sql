-- The rows of bronze_customers, without their provenance.
SELECT * FROM raw_customers WHERE customer_id IS NOT NULL AND email IS NOT NULL
