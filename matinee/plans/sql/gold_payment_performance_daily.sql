SELECT * EXCLUDE (latency, latencies, retries, retry_counts, charged, refunded, collected),
    rounded(100 * successful_payments, payment_attempts) AS payment_success_rate_pct,
    rounded(latency, latencies) AS avg_gateway_latency_ms,
    rounded(retries, retry_counts) AS avg_retry_count,
    charged::DOUBLE AS transaction_amount, refunded::DOUBLE AS refund_amount, collected::DOUBLE AS net_collected_revenue
FROM (
    SELECT payment_ts::DATE AS payment_date, gateway_name, payment_method, booking_channel, city_segment,
        count(DISTINCT payment_id) AS payment_attempts,
        count(*) FILTER (is_sold) AS successful_payments,
        count(*) FILTER (payment_status = 'FAILED') AS failed_payments,
        count(*) FILTER (payment_status = 'PENDING') AS pending_payments,
        count(*) FILTER (payment_status = 'REFUNDED') AS refunded_payments,
        sum(gateway_latency_ms) AS latency, count(gateway_latency_ms) AS latencies,
        sum(retry_count) AS retries, count(retry_count) AS retry_counts,
        sum(money(transaction_amount)) AS charged, sum(refund) AS refunded, sum(revenue) AS collected
    FROM sales
    WHERE payment_id IS NOT NULL
    GROUP BY ALL
)
