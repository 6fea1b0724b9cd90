WITH days AS (
    SELECT city, booking_date, sum(money(realized_revenue)) AS revenue
    FROM gold_revenue_daily
    WHERE booking_date IS NOT NULL
    GROUP BY ALL
)
SELECT d.city, d.booking_date, d.revenue::DOUBLE AS realized_revenue,
    sum(if(d.booking_date - e.booking_date < 7, e.revenue, 0))::DOUBLE AS revenue_7d,
    sum(if(d.booking_date - e.booking_date BETWEEN 7 AND 13, e.revenue, 0))::DOUBLE AS revenue_prior_7d,
    sum(if(e.booking_date >= date_trunc('month', d.booking_date), e.revenue, 0))::DOUBLE AS revenue_month_to_date,
    revenue_7d / nullif(revenue_prior_7d, 0) AS growth_ratio
FROM days d
JOIN days e ON e.city IS NOT DISTINCT FROM d.city AND e.booking_date <= d.booking_date
GROUP BY d.city, d.booking_date, d.revenue
