-- The rows of bronze_theaters, without their provenance.
SELECT * FROM raw_theaters WHERE theater_id IS NOT NULL AND theater_name IS NOT NULL
