SELECT * EXCLUDE (updated_at, delivery_date),
    CASE WHEN imdb_rating >= 8 THEN 'high_acclaim' WHEN imdb_rating >= 6.5 THEN 'mass_market' ELSE 'niche' END
        AS content_segment,
    CASE
        WHEN updated_at::DATE - release_date <= 30 THEN 'new_release'
        WHEN updated_at::DATE - release_date <= 120 THEN 'recent_release'
        ELSE 'catalog_title'
    END AS release_window,
    updated_at
FROM current_movies
WHERE duration_mins BETWEEN 60 AND 300 AND imdb_rating BETWEEN 0 AND 10 AND release_date IS NOT NULL
