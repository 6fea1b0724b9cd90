WITH purchases AS (
    SELECT customer_id, revenue, date_trunc('week', booking_date)::DATE AS week,
        date_trunc('week', min(booking_date) OVER (PARTITION BY customer_id))::DATE AS cohort_week
    FROM sales
    WHERE is_sold AND booking_date IS NOT NULL
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS week_offset, cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    active_customers / cohort_size AS retention_rate,
    sum(revenue)::DOUBLE AS realized_revenue
FROM purchases
JOIN (SELECT cohort_week, count(DISTINCT customer_id) AS cohort_size FROM purchases GROUP BY ALL) USING (cohort_week)
GROUP BY cohort_week, week, cohort_size
