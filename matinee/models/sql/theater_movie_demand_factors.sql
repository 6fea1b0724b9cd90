WITH RECURSIVE fitted AS (
    SELECT 0 AS iteration, movie_id, theater_id, total_capacity, booked_seats, 0::DOUBLE AS appeal, 1::DOUBLE AS pull
    FROM gold_occupancy_daily
    UNION ALL
    SELECT iteration + 1, movie_id, theater_id, total_capacity, booked_seats, new_appeal,
        coalesce(sum(booked_seats) OVER theater / nullif(sum(total_capacity * new_appeal) OVER theater, 0), 0)
    FROM (
        SELECT *, coalesce(sum(booked_seats) OVER movie / nullif(sum(total_capacity * pull) OVER movie, 0), 0)
            AS new_appeal
        FROM fitted
        WHERE iteration < 10
        WINDOW movie AS (PARTITION BY movie_id)
    )
    WINDOW theater AS (PARTITION BY theater_id)
)
SELECT entity_type, entity_id, sum(total_capacity)::BIGINT AS total_capacity,
    sum(booked_seats)::BIGINT AS booked_seats, max(factor) AS factor
FROM (
    SELECT *, unnest(['movie', 'theater']) AS entity_type, unnest([movie_id, theater_id]) AS entity_id,
        unnest([appeal, pull]) AS factor
    FROM fitted
    WHERE iteration = 10
)
GROUP BY ALL
