WITH audiences AS (
    SELECT s.movie_id, customer_id, count(*) OVER (PARTITION BY s.movie_id) AS audience
    FROM sales
    JOIN silver_shows s USING (show_id)
    WHERE is_sold
    GROUP BY s.movie_id, customer_id
),
pairs AS (
    SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS shared_customers,
        count(*) / (max(a.audience) + max(b.audience) - count(*)) AS similarity
    FROM audiences a
    JOIN audiences b ON a.customer_id = b.customer_id AND a.movie_id <> b.movie_id
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT movie_id,
    (row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, other_movie_id))::INTEGER AS overlap_rank,
    other_movie_id, shared_customers, similarity
FROM pairs
QUALIFY overlap_rank <= 10
