SELECT show_id, show_date, show_start_ts, show_end_ts, show_status, show_format, show_language, base_price,
    available_seats, theater_id, theater_name, city, state, city_segment, screens_count, screen_id, seat_capacity,
    avg_seats_per_screen, movie_id, title, genre, language, duration_mins, certification, content_segment,
    isodow(show_date) >= 6 AS is_weekend_show,
    CASE
        WHEN hour(show_start_ts) < 12 THEN 'morning'
        WHEN hour(show_start_ts) < 17 THEN 'afternoon'
        WHEN hour(show_start_ts) < 21 THEN 'prime_time'
        ELSE 'late_night'
    END AS day_part,
    try_cast(date_diff('second', show_start_ts, show_end_ts) // 60 AS INTEGER) AS scheduled_duration_mins,
    s.updated_at
FROM current_shows s
JOIN silver_theaters USING (theater_id)
JOIN silver_movies USING (movie_id)
WHERE show_date IS NOT NULL AND show_end_ts > show_start_ts AND available_seats > 0
