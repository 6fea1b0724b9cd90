SELECT relation, child_key, parent_key,
    CASE
        WHEN parent_key IS NULL THEN 'null_reference'
        WHEN EXISTS (SELECT * FROM delivered_records WHERE feed = parent AND record_key = parent_key) THEN 'dropped'
        ELSE 'unknown'
    END AS reason
FROM (
    SELECT 'show_theater', 'theaters', show_id, theater_id
    FROM current_shows ANTI JOIN silver_theaters USING (theater_id)
    UNION ALL
    SELECT 'show_movie', 'movies', show_id, movie_id
    FROM current_shows ANTI JOIN silver_movies USING (movie_id)
    UNION ALL
    SELECT 'booking_show', 'shows', booking_id, show_id
    FROM current_bookings ANTI JOIN silver_shows USING (show_id)
    UNION ALL
    SELECT 'booking_customer', 'customers', booking_id, customer_id
    FROM current_bookings ANTI JOIN silver_customers USING (customer_id)
    UNION ALL
    SELECT 'payment_booking', 'bookings', payment_id, booking_id
    FROM current_payments ANTI JOIN silver_bookings USING (booking_id)
) orphans(relation, parent, child_key, parent_key)
