SELECT * EXCLUDE (takings),
    rounded(100 * booked_seats, total_capacity) AS occupancy_pct,
    rounded(takings, booked_seats) AS revenue_per_attendee,
    takings::DOUBLE AS realized_revenue
FROM (
    SELECT show_date, theater_id, theater_name, city, state, movie_id, title AS movie_title, genre, language, day_part,
        count(DISTINCT show_id) AS shows_scheduled,
        count(*) FILTER (show_status = 'CANCELLED') AS shows_cancelled,
        sum(available_seats)::BIGINT AS total_capacity,
        sum(seats)::BIGINT AS booked_seats,
        sum(paid)::BIGINT AS paid_bookings,
        sum(revenue) AS takings
    FROM show_sales
    GROUP BY ALL
)
