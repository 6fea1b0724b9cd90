SELECT delivery_date, outcome, count(*) AS row_count, coalesce(sum(money(net_amount)), 0)::DOUBLE AS net_amount
FROM (
    SELECT delivery_date, net_amount, 'bronze_rule' AS outcome
    FROM raw_bookings
    WHERE booking_id IS NULL OR show_id IS NULL
    UNION ALL
    SELECT *, 'superseded'
    FROM (
        SELECT delivery_date, net_amount FROM accepted_bookings
        EXCEPT ALL
        SELECT delivery_date, net_amount FROM current_bookings
    )
    UNION ALL
    SELECT delivery_date, net_amount,
        CASE
            WHEN show_id NOT IN (SELECT show_id FROM silver_shows) THEN 'missing_show'
            WHEN customer_id IS NOT NULL AND tickets_count BETWEEN 1 AND 10 AND net_amount >= 0 THEN 'kept'
            ELSE 'silver_rule'
        END
    FROM current_bookings
)
GROUP BY ALL
