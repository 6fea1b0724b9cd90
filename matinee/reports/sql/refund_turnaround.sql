WITH refunds AS (
    SELECT gateway_name, payment_method, refund_amount,
        (
            SELECT min(epoch_us(parse_time(v.updated_at)))
            FROM accepted_payments v
            WHERE v.payment_id = p.payment_id AND v.payment_status = 'REFUNDED'
        ) - epoch_us(payment_ts) AS micros
    FROM silver_payments p
    WHERE payment_status = 'REFUNDED'
)
SELECT gateway_name, payment_method,
    count(*) AS refund_count,
    coalesce(sum(money(refund_amount)), 0)::DOUBLE AS refunded_amount,
    count(*) - count(micros) AS undated_refunds,
    count(*) FILTER (micros < 0) AS backdated_refunds,
    count(*) FILTER (micros > 7 * 86400e6) AS overdue_refunds,
    (sum(micros) FILTER (micros >= 0))::DOUBLE / count(*) FILTER (micros >= 0) / 1e6 / 3600 AS avg_hours,
    max(micros) FILTER (micros >= 0) / 3600e6 AS max_hours
FROM refunds
GROUP BY ALL
