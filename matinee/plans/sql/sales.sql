-- The booking fact with exact amounts, and the tickets that count as sold.
SELECT *,
    is_successful_booking = 1 AS is_sold,
    tickets_count * is_successful_booking AS sold,
    money(realized_revenue) AS revenue,
    money(effective_refund_amount) AS refund
FROM silver_bookings
