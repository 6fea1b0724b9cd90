SELECT DISTINCT * EXCLUDE (delivery_date) FROM accepted_bookings
