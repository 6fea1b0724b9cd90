WITH queue AS (
    SELECT *, sum(tickets_count) OVER (PARTITION BY show_id ORDER BY booked_at NULLS LAST, booking_id) AS taken,
        (sum(tickets_count) OVER (PARTITION BY show_id))::BIGINT AS seats_sold
    FROM booking_totals
    WHERE is_paid
)
SELECT show_id, show_date, theater_name, show_capacity, seats_sold, booking_id AS first_excess_booking_id,
    booked_at AS oversold_at, count(*) OVER (PARTITION BY show_id) AS excess_bookings
FROM queue
WHERE taken > show_capacity
QUALIFY taken - tickets_count <= show_capacity
