-- The outcome of each ingest rule for each delivered row.
SELECT 'bronze_theaters' AS table_name, MAP {
    'theater_id_present': theater_id IS NOT NULL,
    'theater_name_present': theater_name IS NOT NULL
} AS checks
FROM raw_theaters
UNION ALL
SELECT 'bronze_movies' AS table_name, MAP {
    'movie_id_present': movie_id IS NOT NULL,
    'title_present': title IS NOT NULL
} AS checks
FROM raw_movies
UNION ALL
SELECT 'bronze_customers' AS table_name, MAP {
    'customer_id_present': customer_id IS NOT NULL,
    'email_present': email IS NOT NULL
} AS checks
FROM raw_customers
UNION ALL
SELECT 'bronze_shows' AS table_name, MAP {
    'show_id_present': show_id IS NOT NULL,
    'show_start_present': show_start_ts IS NOT NULL
} AS checks
FROM raw_shows
UNION ALL
SELECT 'bronze_bookings' AS table_name, MAP {
    'booking_id_present': booking_id IS NOT NULL,
    'show_id_present': show_id IS NOT NULL
} AS checks
FROM raw_bookings
UNION ALL
SELECT 'bronze_payments' AS table_name, MAP {
    'payment_id_present': payment_id IS NOT NULL,
    'booking_id_present': booking_id IS NOT NULL
} AS checks
FROM raw_payments
