SELECT booking_id, show_id, show_date, theater_name, customer_id, email, booking_status,
    refund::DOUBLE AS amount_refunded, revenue::DOUBLE AS amount_due
FROM booking_totals
LEFT JOIN silver_customers USING (customer_id)
WHERE show_status = 'CANCELLED' AND revenue > 0
