SELECT payment_id, booking_id, payment_ts, payment_ts::DATE AS payment_date, payment_method, gateway_name,
    payment_status, payment_reference, transaction_amount, refund_amount, gateway_latency_ms, retry_count,
    if(payment_status = 'SUCCESS', 1, 0) AS is_successful_payment,
    if(payment_status = 'FAILED', 1, 0) AS is_failed_payment,
    if(payment_status = 'REFUNDED', 1, 0) AS is_refunded_payment,
    CASE payment_status
        WHEN 'SUCCESS' THEN transaction_amount
        WHEN 'REFUNDED' THEN transaction_amount - refund_amount
        ELSE 0
    END AS net_collected_amount,
    updated_at
FROM current_payments
WHERE payment_ts IS NOT NULL AND transaction_amount >= 0
