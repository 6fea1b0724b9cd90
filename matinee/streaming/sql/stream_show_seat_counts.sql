SELECT show_id, count(*) AS open_bookings,
    sum(if(booking_status = 'CONFIRMED', tickets_count, 0))::BIGINT AS confirmed_seats,
    sum(if(booking_status = 'PENDING', tickets_count, 0))::BIGINT AS held_seats
FROM current_bookings
WHERE tickets_count BETWEEN 1 AND 10 AND booking_status IN ('CONFIRMED', 'PENDING')
GROUP BY ALL
