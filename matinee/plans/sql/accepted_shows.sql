-- The rows of bronze_shows, without their provenance.
SELECT * FROM raw_shows WHERE show_id IS NOT NULL AND show_start_ts IS NOT NULL
