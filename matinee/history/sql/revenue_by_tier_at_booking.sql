SELECT h.loyalty_tier AS tier_at_booking, s.loyalty_tier AS current_tier,
    count(DISTINCT booking_id) AS bookings_count,
    sum(sold)::BIGINT AS tickets_sold,
    sum(revenue)::DOUBLE AS realized_revenue
FROM sales s
LEFT JOIN customer_tier_history h
    ON h.customer_id = s.customer_id AND valid_from <= booked_at AND booked_at < coalesce(valid_to, 'infinity')
GROUP BY ALL
