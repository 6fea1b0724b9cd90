-- The names of the rules that drop rows, so that a table without rows is reported too.
SELECT table_name, unnest(rule_names) AS rule_name
FROM (VALUES
    ('bronze_theaters', ['theater_id_present', 'theater_name_present']),
    ('bronze_movies', ['movie_id_present', 'title_present']),
    ('bronze_customers', ['customer_id_present', 'email_present']),
    ('bronze_shows', ['show_id_present', 'show_start_present']),
    ('bronze_bookings', ['booking_id_present', 'show_id_present']),
    ('bronze_payments', ['payment_id_present', 'booking_id_present']),
    ('silver_theaters', ['valid_theater_key', 'valid_screens_count', 'valid_seat_capacity', 'valid_opened_on']),
    ('silver_movies', ['valid_movie_key', 'valid_duration', 'valid_rating', 'valid_release_date']),
    ('silver_customers', ['valid_customer_key', 'valid_email_shape', 'valid_phone_shape', 'valid_signup_ts']),
    ('silver_shows', ['valid_show_key', 'valid_show_date', 'valid_show_window', 'valid_available_seats']),
    ('silver_payments', ['valid_payment_key', 'valid_booking_reference', 'valid_payment_ts',
        'valid_transaction_amount']),
    ('silver_bookings', ['valid_booking_key', 'valid_customer_reference', 'valid_show_reference',
        'valid_tickets_count', 'valid_net_amount'])
) rules(table_name, rule_names)
