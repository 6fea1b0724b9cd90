-- Each booking of the fact once, with the totals of its payment rows.
SELECT booking_id, customer_id, show_id, show_date, show_status, show_capacity, theater_name, genre, content_segment,
    day_part, booked_at, booking_date, booking_status, coupon_code, tickets_count, gross_amount, discount_amount,
    bool_or(is_sold) AS is_paid, sum(revenue) AS revenue, coalesce(sum(refund), 0) AS refund
FROM sales
GROUP BY ALL
