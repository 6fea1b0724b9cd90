-- The winning version of each payment. Descending order puts nulls last.
SELECT * REPLACE (
    parse_time(v.payment_ts) AS payment_ts,
    parse_time(v.updated_at) AS updated_at
)
FROM accepted_payments v
QUALIFY row_number() OVER (
    PARTITION BY payment_id
    ORDER BY parse_time(v.updated_at) DESC, delivery_date DESC, booking_id DESC, v.payment_ts DESC,
        payment_method DESC, gateway_name DESC, payment_status DESC, transaction_amount DESC,
        refund_amount DESC, gateway_latency_ms DESC, retry_count DESC, payment_reference DESC
) = 1
