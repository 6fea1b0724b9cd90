WITH weeks AS (
    SELECT movie_id, greatest(floor((show_date - release_date) / 7) + 1, 0)::INTEGER AS run_week, movie_title,
        sum(shows_scheduled)::BIGINT AS shows_scheduled, sum(booked_seats)::BIGINT AS booked_seats,
        100 * sum(booked_seats) / sum(total_capacity) AS occupancy_pct, sum(money(realized_revenue)) AS revenue
    FROM gold_occupancy_daily
    JOIN silver_movies USING (movie_id)
    GROUP BY ALL
)
SELECT w.* EXCLUDE (revenue), w.revenue::DOUBLE AS realized_revenue,
    (sum(w.revenue) OVER (PARTITION BY w.movie_id ORDER BY w.run_week))::DOUBLE AS cumulative_revenue,
    (100 * w.revenue)::BIGINT / nullif(100 * earlier.revenue, 0)::BIGINT AS hold_ratio
FROM weeks w
LEFT JOIN weeks earlier ON earlier.movie_id = w.movie_id AND earlier.run_week = w.run_week - 1
