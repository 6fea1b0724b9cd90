SELECT b.booking_id, booked_at, payment_id, instant AS payment_ts, payment_id IS NOT NULL AS is_paid_in_time
FROM (SELECT DISTINCT booking_id, booked_at FROM booking_events) b
LEFT JOIN (
    SELECT DISTINCT payment_id, booking_id, parse_time(payment_ts) AS instant
    FROM accepted_payments
    WHERE payment_status = 'SUCCESS'
) p ON p.booking_id = b.booking_id AND instant BETWEEN booked_at AND booked_at + INTERVAL 20 MINUTE
