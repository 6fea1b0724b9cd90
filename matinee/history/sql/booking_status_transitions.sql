WITH states AS (
    SELECT booking_id, parse_time(updated_at) AS changed_at, booking_status
    FROM accepted_bookings
    WHERE changed_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY booking_id, changed_at
        ORDER BY delivery_date DESC, customer_id DESC, show_id DESC, theater_id DESC, movie_id DESC, booked_at DESC,
            tickets_count DESC, gross_amount DESC, discount_amount DESC, convenience_fee DESC, net_amount DESC,
            booking_status DESC
    ) = 1
),
steps AS (
    SELECT booking_id, lag(booking_status) OVER in_order AS from_status, booking_status AS to_status,
        (epoch_us(changed_at) - epoch_us(lag(changed_at) OVER in_order)) / 1e6 AS seconds
    FROM states
    WINDOW in_order AS (PARTITION BY booking_id ORDER BY changed_at)
)
SELECT from_status, to_status, count(*) AS transition_count, count(DISTINCT booking_id) AS bookings_count,
    sum((seconds * 1e6)::BIGINT)::DOUBLE / count(*) / 1e6 AS avg_seconds, max(seconds) AS max_seconds
FROM steps
WHERE seconds IS NOT NULL AND from_status IS DISTINCT FROM to_status
GROUP BY ALL
