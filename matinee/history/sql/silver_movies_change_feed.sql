WITH gone AS (SELECT * FROM silver_movies__before_cutoff EXCEPT SELECT * FROM silver_movies),
added AS (SELECT * FROM silver_movies EXCEPT SELECT * FROM silver_movies__before_cutoff)
SELECT a.*, if(b.movie_id IS NULL, 'delete', 'update_preimage') AS _change_type
FROM gone a LEFT JOIN added b ON a.movie_id = b.movie_id
UNION ALL
SELECT a.*, if(b.movie_id IS NULL, 'insert', 'update_postimage')
FROM added a LEFT JOIN gone b ON a.movie_id = b.movie_id
