-- The outcome of each silver rule for each row that it checks.
SELECT 'silver_theaters' AS table_name, theater_id AS record_key, updated_at, delivery_date, MAP {
    'valid_theater_key': theater_id IS NOT NULL,
    'valid_screens_count': screens_count > 0,
    'valid_seat_capacity': seat_capacity > 0,
    'valid_opened_on': opened_on IS NOT NULL
} AS checks
FROM current_theaters
UNION ALL
SELECT 'silver_movies' AS table_name, movie_id AS record_key, updated_at, delivery_date, MAP {
    'valid_movie_key': movie_id IS NOT NULL,
    'valid_duration': duration_mins BETWEEN 60 AND 300,
    'valid_rating': imdb_rating BETWEEN 0 AND 10,
    'valid_release_date': release_date IS NOT NULL
} AS checks
FROM current_movies
UNION ALL
SELECT 'silver_customers' AS table_name, customer_id AS record_key, updated_at, delivery_date, MAP {
    'valid_customer_key': customer_id IS NOT NULL,
    'valid_email_shape': email LIKE '%@%',
    'valid_phone_shape': length(phone) >= 10,
    'valid_signup_ts': signup_ts IS NOT NULL
} AS checks
FROM current_customers
UNION ALL
SELECT 'silver_shows' AS table_name, show_id AS record_key, updated_at, delivery_date, MAP {
    'valid_show_key': show_id IS NOT NULL,
    'valid_show_date': show_date IS NOT NULL,
    'valid_show_window': show_end_ts > show_start_ts,
    'valid_available_seats': available_seats > 0
} AS checks
FROM current_shows
SEMI JOIN silver_theaters USING (theater_id)
SEMI JOIN silver_movies USING (movie_id)
UNION ALL
SELECT 'silver_bookings' AS table_name, booking_id AS record_key, updated_at, delivery_date, MAP {
    'valid_booking_key': booking_id IS NOT NULL,
    'valid_customer_reference': customer_id IS NOT NULL,
    'valid_show_reference': show_id IS NOT NULL,
    'valid_tickets_count': tickets_count BETWEEN 1 AND 10,
    'valid_net_amount': net_amount >= 0
} AS checks
FROM current_bookings
SEMI JOIN silver_shows USING (show_id)
LEFT JOIN (SELECT booking_id FROM silver_payments) USING (booking_id)
UNION ALL
SELECT 'silver_payments' AS table_name, payment_id AS record_key, updated_at, delivery_date, MAP {
    'valid_payment_key': payment_id IS NOT NULL,
    'valid_booking_reference': booking_id IS NOT NULL,
    'valid_payment_ts': payment_ts IS NOT NULL,
    'valid_transaction_amount': transaction_amount >= 0
} AS checks
FROM current_payments
