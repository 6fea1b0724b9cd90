SELECT feed, delivery_date,
    count(*) AS row_count,
    count(DISTINCT record_key) FILTER (delivery_date = key_first_seen) AS new_keys,
    count(*) - count(DISTINCT record) FILTER (delivery_date = record_first_seen) AS resent_rows,
    count(*) FILTER (lag_days > 1) AS late_rows,
    count(*) - count(changed_at) AS undated_rows,
    max(lag_days)::INTEGER AS max_lag_days
FROM (
    SELECT *, delivery_date - changed_at::DATE AS lag_days,
        min(delivery_date) OVER (PARTITION BY feed, record_key) AS key_first_seen,
        min(delivery_date) OVER (PARTITION BY feed, record) AS record_first_seen
    FROM delivered_records
)
GROUP BY ALL
