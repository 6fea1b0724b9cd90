-- Scope: only the deliveries before the default cutoff date.
raw_theaters AS (SELECT * FROM raw_theaters WHERE delivery_date < DATE '2025-02-01'),
raw_movies AS (SELECT * FROM raw_movies WHERE delivery_date < DATE '2025-02-01'),
raw_customers AS (SELECT * FROM raw_customers WHERE delivery_date < DATE '2025-02-01'),
raw_shows AS (SELECT * FROM raw_shows WHERE delivery_date < DATE '2025-02-01'),
raw_bookings AS (SELECT * FROM raw_bookings WHERE delivery_date < DATE '2025-02-01'),
raw_payments AS (SELECT * FROM raw_payments WHERE delivery_date < DATE '2025-02-01')
