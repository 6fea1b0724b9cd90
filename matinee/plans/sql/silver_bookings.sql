SELECT booking_id, customer_id, show_id, b.theater_id, b.movie_id, booked_at, booked_at::DATE AS booking_date,
    booking_status, booking_channel, coupon_code, tickets_count, gross_amount, discount_amount, convenience_fee,
    net_amount, payment_id, payment_ts, payment_method, gateway_name, payment_status, transaction_amount,
    refund_amount, gateway_latency_ms, retry_count, net_collected_amount, show_date, show_start_ts, show_end_ts,
    show_status, show_format, day_part, base_price, available_seats AS show_capacity, theater_name, s.city, s.state,
    city_segment, title AS movie_title, genre, language, content_segment, loyalty_tier, age_band,
    if(booking_status = 'CONFIRMED' AND payment_status = 'SUCCESS', 1, 0) AS is_successful_booking,
    if(payment_status = 'REFUNDED', refund_amount, 0) AS effective_refund_amount,
    if(payment_status IN ('SUCCESS', 'REFUNDED'), greatest(transaction_amount - coalesce(refund_amount, 0), 0), 0)
        AS realized_revenue,
    rounded(100 * tickets_count, available_seats) AS occupancy_pct_per_booking,
    b.updated_at
FROM current_bookings b
JOIN silver_shows s USING (show_id)
LEFT JOIN silver_payments USING (booking_id)
LEFT JOIN silver_customers USING (customer_id)
WHERE b.customer_id IS NOT NULL AND tickets_count BETWEEN 1 AND 10 AND net_amount >= 0
