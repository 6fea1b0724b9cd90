-- The rows of bronze_movies, without their provenance.
SELECT * FROM raw_movies WHERE movie_id IS NOT NULL AND title IS NOT NULL
