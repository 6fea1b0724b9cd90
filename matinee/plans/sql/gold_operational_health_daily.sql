SELECT * EXCLUDE (percentages, takings, refunds),
    rounded(100 * booked_seats, total_capacity) AS occupancy_pct,
    rounded(100 * cancelled_shows, total_shows) AS show_cancellation_rate_pct,
    rounded(percentages, total_shows) AS avg_show_occupancy_pct,
    takings::DOUBLE AS realized_revenue,
    refunds::DOUBLE AS refund_amount
FROM (
    SELECT show_date, theater_id, theater_name, city, state, city_segment,
        count(DISTINCT show_id) AS total_shows,
        count(*) FILTER (show_status = 'CANCELLED') AS cancelled_shows,
        count(*) FILTER (paid = 0) AS shows_without_bookings,
        sum(available_seats)::BIGINT AS total_capacity,
        sum(seats)::BIGINT AS booked_seats,
        sum(rounded(100 * seats, available_seats)::DECIMAL(18, 2)) AS percentages,
        sum(revenue) AS takings,
        sum(refund) AS refunds
    FROM show_sales
    GROUP BY ALL
)
