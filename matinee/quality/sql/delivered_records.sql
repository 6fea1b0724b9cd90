-- Every delivered row of every feed. A record is a row without its delivery date, as text in which minus zero is zero.
SELECT feed, record_key, required, delivery_date, parse_time(updated_at) AS changed_at,
    regexp_replace(fields::VARCHAR, '(\w":)-(0\.0[,}])', '\1\2', 'g') AS record
FROM (
    SELECT 'theaters', theater_id, theater_name, delivery_date, updated_at,
        to_json(struct_pack(*COLUMNS(* EXCLUDE delivery_date)))
    FROM raw_theaters
    UNION ALL
    SELECT 'movies', movie_id, title, delivery_date, updated_at,
        to_json(struct_pack(*COLUMNS(* EXCLUDE delivery_date)))
    FROM raw_movies
    UNION ALL
    SELECT 'customers', customer_id, email, delivery_date, updated_at,
        to_json(struct_pack(*COLUMNS(* EXCLUDE delivery_date)))
    FROM raw_customers
    UNION ALL
    SELECT 'shows', show_id, show_start_ts, delivery_date, updated_at,
        to_json(struct_pack(*COLUMNS(* EXCLUDE delivery_date)))
    FROM raw_shows
    UNION ALL
    SELECT 'bookings', booking_id, show_id, delivery_date, updated_at,
        to_json(struct_pack(*COLUMNS(* EXCLUDE delivery_date)))
    FROM raw_bookings
    UNION ALL
    SELECT 'payments', payment_id, booking_id, delivery_date, updated_at,
        to_json(struct_pack(*COLUMNS(* EXCLUDE delivery_date)))
    FROM raw_payments
) deliveries(feed, record_key, required, delivery_date, updated_at, fields)
