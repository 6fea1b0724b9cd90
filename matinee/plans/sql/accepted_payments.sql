-- The rows of bronze_payments, without their provenance.
SELECT * FROM raw_payments WHERE payment_id IS NOT NULL AND booking_id IS NOT NULL
