-- The winning version of each booking. Descending order puts nulls last.
SELECT * REPLACE (
    parse_time(v.booked_at) AS booked_at,
    parse_time(v.updated_at) AS updated_at
)
FROM accepted_bookings v
QUALIFY row_number() OVER (
    PARTITION BY booking_id
    ORDER BY parse_time(v.updated_at) DESC, delivery_date DESC, customer_id DESC, show_id DESC, theater_id DESC,
        movie_id DESC, v.booked_at DESC, tickets_count DESC, gross_amount DESC,
        discount_amount DESC, convenience_fee DESC, net_amount DESC, booking_status DESC,
        booking_channel DESC, coupon_code DESC, customer_city DESC, movie_genre DESC
) = 1
