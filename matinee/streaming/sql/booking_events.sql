SELECT booking_id, customer_id, show_id, instant AS booked_at
FROM (SELECT *, parse_time(booked_at) AS instant FROM accepted_bookings)
WHERE instant IS NOT NULL
