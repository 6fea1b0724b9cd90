SELECT *, rounded(realized_revenue, successful_bookings) AS avg_order_value
FROM (
    SELECT booking_date, city, state, city_segment, genre, language, booking_channel,
        count(DISTINCT booking_id) AS bookings_count,
        sum(sold)::BIGINT AS tickets_sold,
        sum(if(booking_status = 'CONFIRMED', money(gross_amount), 0))::DOUBLE AS gross_booking_value,
        sum(if(is_sold, money(convenience_fee), 0))::DOUBLE AS convenience_fee_revenue,
        sum(money(discount_amount))::DOUBLE AS discount_burn,
        sum(refund)::DOUBLE AS refund_amount,
        sum(revenue)::DOUBLE AS realized_revenue,
        count(*) FILTER (is_sold) AS successful_bookings,
        count(*) FILTER (booking_status = 'CANCELLED') AS cancelled_bookings
    FROM sales
    GROUP BY ALL
)
