WITH bad_hours AS (
    SELECT gateway_name, date_trunc('hour', payment_ts) AS hour, count(*) AS n, sum(is_failed_payment) AS failed,
        sum(is_failed_payment * money(transaction_amount)) AS amount
    FROM silver_payments
    GROUP BY ALL
    HAVING failed >= 3 AND 2 * failed >= n
),
marked AS (
    SELECT *, lag(hour) OVER (PARTITION BY gateway_name ORDER BY hour) IS DISTINCT FROM hour - INTERVAL 1 HOUR AS begins
    FROM bad_hours
)
SELECT gateway_name, outage_start, max(hour) + INTERVAL 1 HOUR AS outage_end,
    sum(n)::BIGINT AS attempts, sum(failed)::BIGINT AS failures, sum(amount)::DOUBLE AS failed_amount
FROM (SELECT *, max(if(begins, hour, NULL)) OVER (PARTITION BY gateway_name ORDER BY hour) AS outage_start FROM marked)
GROUP BY ALL
