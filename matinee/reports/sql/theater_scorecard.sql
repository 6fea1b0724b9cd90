SELECT month_start, theater_id, theater_name, city,
    sum(total_shows)::BIGINT AS total_shows,
    sum(cancelled_shows)::BIGINT AS cancelled_shows,
    sum(shows_without_bookings)::BIGINT AS shows_without_bookings,
    sum(revenue)::DOUBLE AS realized_revenue,
    100 * sum(booked_seats) / sum(total_capacity) AS occupancy_pct,
    100 * sum(sum(booked_seats)) OVER league / sum(sum(total_capacity)) OVER league AS city_occupancy_pct,
    (rank() OVER (league ORDER BY sum(revenue) DESC))::INTEGER AS city_rank
FROM (
    SELECT *, date_trunc('month', show_date)::DATE AS month_start, money(realized_revenue) AS revenue
    FROM gold_operational_health_daily
)
GROUP BY month_start, theater_id, theater_name, city
WINDOW league AS (PARTITION BY month_start, city)
