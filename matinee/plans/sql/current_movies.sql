-- The winning version of each movie. Descending order puts nulls last.
SELECT * REPLACE (
    parse_date(v.release_date) AS release_date,
    parse_time(v.updated_at) AS updated_at
)
FROM accepted_movies v
QUALIFY row_number() OVER (
    PARTITION BY movie_id
    ORDER BY parse_time(v.updated_at) DESC, delivery_date DESC, title DESC, genre DESC, language DESC,
        duration_mins DESC, certification DESC, v.release_date DESC, imdb_rating DESC,
        movie_format DESC, distributor DESC
) = 1
