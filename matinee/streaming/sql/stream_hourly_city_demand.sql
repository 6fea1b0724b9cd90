SELECT date_trunc('hour', booked_at) AS hour_start, city, genre, count(DISTINCT booking_id) AS bookings_count
FROM booking_events
JOIN silver_shows USING (show_id)
GROUP BY ALL
