SELECT nullif(upper(trim(coupon_code, ' ')), '') AS coupon,
    count(*) AS bookings_count,
    count(*) FILTER (is_paid) AS paid_bookings,
    count(*) FILTER (is_paid AND purchase_no = 1) AS first_purchases,
    coalesce(sum(money(gross_amount)) FILTER (is_paid), 0)::DOUBLE AS gross_amount,
    coalesce(sum(money(discount_amount)) FILTER (is_paid), 0)::DOUBLE AS discount_amount,
    sum(revenue)::DOUBLE AS realized_revenue
FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, is_paid ORDER BY booked_at NULLS LAST, booking_id)
        AS purchase_no
    FROM booking_totals
)
GROUP BY ALL
