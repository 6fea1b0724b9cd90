WITH attempts AS (
    SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY payment_ts, payment_id) AS attempt_no
    FROM silver_payments
),
recoveries AS (
    SELECT * FROM attempts
    WHERE attempt_no > 1 AND payment_status IN ('SUCCESS', 'REFUNDED')
    QUALIFY attempt_no = min(attempt_no) OVER (PARTITION BY booking_id)
)
SELECT a.gateway_name, a.payment_method,
    count(*) AS failed_bookings,
    count(r.payment_id) AS recovered_bookings,
    count(r.payment_id) FILTER (r.gateway_name IS DISTINCT FROM a.gateway_name) AS switched_gateway,
    coalesce(sum(money(r.transaction_amount)), 0)::DOUBLE AS recovered_amount,
    avg(epoch_us(r.payment_ts) - epoch_us(a.payment_ts)) / 1e6 AS avg_recovery_seconds
FROM attempts a
LEFT JOIN recoveries r USING (booking_id)
WHERE a.attempt_no = 1 AND a.payment_status = 'FAILED'
GROUP BY ALL
