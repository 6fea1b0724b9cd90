SELECT booking_date,
    count(DISTINCT booking_id) AS bookings_count,
    count(*) FILTER (row_no = 2) AS multi_payment_bookings,
    count(*) FILTER (row_no > 1) AS extra_rows,
    coalesce(sum(sold) FILTER (row_no > 1), 0)::BIGINT AS excess_tickets,
    coalesce(sum(money(gross_amount)) FILTER (row_no > 1 AND booking_status = 'CONFIRMED'), 0)::DOUBLE
        AS excess_gross_value,
    coalesce(sum(money(discount_amount)) FILTER (row_no > 1), 0)::DOUBLE AS excess_discount
FROM (SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY is_sold DESC) AS row_no FROM sales)
GROUP BY ALL
