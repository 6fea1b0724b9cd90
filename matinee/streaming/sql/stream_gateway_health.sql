WITH outcomes AS (
    SELECT DISTINCT payment_id, gateway_name, parse_time(payment_ts) AS instant, payment_status, gateway_latency_ms
    FROM accepted_payments
    WHERE payment_status IN ('SUCCESS', 'FAILED') AND instant IS NOT NULL
)
SELECT time_bucket(INTERVAL 15 MINUTE, instant) - to_minutes(minutes_back) AS window_start, gateway_name,
    count(*) AS outcome_count,
    count(*) FILTER (payment_status = 'FAILED') AS failure_count,
    failure_count / outcome_count AS failure_rate,
    avg(gateway_latency_ms) AS avg_latency_ms
FROM (SELECT *, unnest([0, 15, 30, 45]) AS minutes_back FROM outcomes)
GROUP BY window_start, gateway_name
