WITH days AS (
    SELECT gateway_name, payment_date, count(*) AS attempts, sum(is_failed_payment)::BIGINT AS failures
    FROM silver_payments
    GROUP BY ALL
)
SELECT d.*, d.failures / d.attempts AS failure_rate,
    coalesce(sum(b.attempts), 0)::BIGINT AS baseline_attempts,
    sum(b.failures) / sum(b.attempts) AS baseline_rate,
    d.failures >= 5 AND baseline_attempts >= 50 AND d.failures * sum(b.attempts) >= 2 * sum(b.failures) * d.attempts
        AS is_spike
FROM days d
LEFT JOIN days b
    ON b.gateway_name IS NOT DISTINCT FROM d.gateway_name AND d.payment_date - b.payment_date BETWEEN 1 AND 14
GROUP BY d.gateway_name, d.payment_date, d.attempts, d.failures
