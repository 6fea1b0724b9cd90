SELECT gateway_name, payment_date,
    count(*) AS payment_count,
    sum(is_successful_payment)::BIGINT AS successful_payments,
    sum(is_refunded_payment)::BIGINT AS refunded_payments,
    count(*) - count(net_collected_amount) AS unknown_amounts,
    sum(collected)::DOUBLE AS net_collected,
    sum(if(is_matched, 0, collected))::DOUBLE AS unmatched_collected,
    (sum(sum(collected)) OVER (PARTITION BY gateway_name ORDER BY payment_date))::DOUBLE AS running_balance
FROM (
    SELECT *, coalesce(money(net_collected_amount), 0) AS collected,
        booking_id IN (SELECT booking_id FROM silver_bookings) AS is_matched
    FROM silver_payments
)
GROUP BY gateway_name, payment_date
