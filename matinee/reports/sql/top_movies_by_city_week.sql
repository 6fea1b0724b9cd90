SELECT week_start, city, (row_number() OVER (chart ORDER BY revenue DESC, movie_id))::INTEGER AS chart_position,
    movie_id, movie_title, shows_scheduled, booked_seats, revenue::DOUBLE AS realized_revenue,
    (100 * revenue)::BIGINT / nullif(100 * sum(revenue) OVER chart, 0)::BIGINT AS revenue_share
FROM (
    SELECT date_trunc('week', show_date)::DATE AS week_start, city, movie_id, movie_title,
        sum(shows_scheduled)::BIGINT AS shows_scheduled, sum(booked_seats)::BIGINT AS booked_seats,
        sum(money(realized_revenue)) AS revenue
    FROM gold_occupancy_daily
    GROUP BY ALL
)
WINDOW chart AS (PARTITION BY week_start, city)
QUALIFY chart_position <= 5
