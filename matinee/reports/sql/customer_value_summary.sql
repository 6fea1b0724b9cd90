WITH favorites AS (
    SELECT customer_id, genre AS favorite_genre
    FROM booking_totals
    WHERE is_paid AND genre IS NOT NULL
    GROUP BY customer_id, genre
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sum(tickets_count) DESC, genre) = 1
)
SELECT customer_id, loyalty_tier, marketing_opt_in,
    count(booking_id) AS bookings_count,
    count(*) FILTER (is_paid) AS paid_bookings,
    coalesce(sum(tickets_count) FILTER (is_paid), 0)::BIGINT AS tickets_bought,
    coalesce(sum(revenue), 0)::DOUBLE AS realized_revenue,
    max(booking_date) FILTER (is_paid) AS last_paid_date,
    ((SELECT max(booking_date) FROM silver_bookings) - last_paid_date)::INTEGER AS recency_days,
    favorite_genre
FROM silver_customers
LEFT JOIN booking_totals USING (customer_id)
LEFT JOIN favorites USING (customer_id)
GROUP BY customer_id, loyalty_tier, marketing_opt_in, favorite_genre
