WITH demand AS (
    SELECT max(booking_date) AS latest_booking_date, count(DISTINCT booking_id) AS total_bookings,
        sum(sold)::BIGINT AS tickets_sold, sum(revenue)::DOUBLE AS takings, sum(refund)::DOUBLE AS refunds,
        count(DISTINCT customer_id) FILTER (is_sold) AS active_customers,
        sum(if(payment_status = 'FAILED', 1, 0)) AS failures, count(payment_id) AS attempts,
        sum(gateway_latency_ms) AS latency, count(gateway_latency_ms) AS latencies,
        sum(retry_count) AS retries, count(retry_count) AS retry_counts
    FROM sales
),
supply AS (
    SELECT count(DISTINCT theater_id) AS active_theaters, count(*) AS total_shows,
        sum(if(show_status = 'CANCELLED', 1, 0))::BIGINT AS cancelled_shows, sum(available_seats) AS capacity
    FROM silver_shows
)
SELECT latest_booking_date, total_bookings, tickets_sold, takings AS realized_revenue, refunds AS refund_amount,
    active_customers, active_theaters, total_shows, cancelled_shows,
    rounded(100 * tickets_sold, capacity) AS network_occupancy_pct,
    rounded(100 * cancelled_shows, total_shows) AS show_cancellation_rate_pct,
    rounded(total_bookings, active_customers) AS bookings_per_active_customer,
    rounded(100 * failures, attempts) AS payment_failure_rate_pct,
    rounded(latency, latencies) AS avg_gateway_latency_ms,
    rounded(retries, retry_counts) AS avg_retry_count
FROM demand POSITIONAL JOIN supply
