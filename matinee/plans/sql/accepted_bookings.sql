-- The rows of bronze_bookings, without their provenance.
SELECT * FROM raw_bookings WHERE booking_id IS NOT NULL AND show_id IS NOT NULL
