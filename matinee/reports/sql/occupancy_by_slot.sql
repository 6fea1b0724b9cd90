SELECT city_segment, is_weekend_show, day_part, show_format,
    count(*) AS show_count,
    count(*) FILTER (seats = 0) AS empty_shows,
    count(*) FILTER (seats >= available_seats) AS full_shows,
    100 * sum(seats) / sum(available_seats) AS occupancy_pct,
    median(100 * seats / available_seats) AS median_occupancy_pct
FROM show_sales
WHERE show_status IS DISTINCT FROM 'CANCELLED'
GROUP BY ALL
