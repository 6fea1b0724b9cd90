WITH findings AS (
    SELECT booking_id, booking_status, net_amount,
        count(payment_id) AS payment_count,
        count(*) FILTER (payment_status = 'SUCCESS') AS success_count,
        sum(revenue)::DOUBLE AS takings,
        success_count > 1 AS double_charge,
        booking_status = 'CONFIRMED' AND success_count = 0 AS confirmed_unpaid,
        booking_status IS DISTINCT FROM 'CONFIRMED' AND success_count > 0 AS paid_not_confirmed,
        bool_or(payment_status = 'SUCCESS' AND money(transaction_amount) <> money(net_amount)) AS amount_mismatch,
        bool_or(payment_status = 'REFUNDED' AND coalesce(refund_amount > transaction_amount, true)) AS refund_invalid
    FROM sales
    GROUP BY booking_id, booking_status, net_amount
)
SELECT booking_id, issue, booking_status, net_amount, payment_count, success_count, takings AS realized_revenue
FROM (
    UNPIVOT findings ON double_charge, confirmed_unpaid, paid_not_confirmed, amount_mismatch, refund_invalid
    INTO NAME issue VALUE applies
)
WHERE applies
