-- The columns of each feed, with their types.
SELECT 'theaters' AS feed, column_name, column_type, column_name IN ('theater_id', 'theater_name') AS is_required
FROM (DESCRIBE raw_theaters)
UNION ALL
SELECT 'movies' AS feed, column_name, column_type, column_name IN ('movie_id', 'title') AS is_required
FROM (DESCRIBE raw_movies)
UNION ALL
SELECT 'customers' AS feed, column_name, column_type, column_name IN ('customer_id', 'email') AS is_required
FROM (DESCRIBE raw_customers)
UNION ALL
SELECT 'shows' AS feed, column_name, column_type, column_name IN ('show_id', 'show_start_ts') AS is_required
FROM (DESCRIBE raw_shows)
UNION ALL
SELECT 'bookings' AS feed, column_name, column_type, column_name IN ('booking_id', 'show_id') AS is_required
FROM (DESCRIBE raw_bookings)
UNION ALL
SELECT 'payments' AS feed, column_name, column_type, column_name IN ('payment_id', 'booking_id') AS is_required
FROM (DESCRIBE raw_payments)
