SELECT CASE grouping(month_start, state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'month'
        ELSE 'total' END AS level,
    month_start, state, city,
    count(DISTINCT booking_id) AS bookings_count,
    sum(sold)::BIGINT AS tickets_sold,
    count(DISTINCT customer_id) FILTER (is_sold) AS active_customers,
    sum(revenue)::DOUBLE AS realized_revenue
FROM (SELECT *, date_trunc('month', booking_date)::DATE AS month_start FROM sales)
GROUP BY ROLLUP (month_start, state, city)
HAVING count(*) > 0
