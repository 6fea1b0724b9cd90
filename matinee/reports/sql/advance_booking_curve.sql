SELECT *, sum(tickets_sold) OVER (curve ORDER BY days_ahead DESC) / sum(tickets_sold) OVER curve AS cumulative_share
FROM (
    SELECT content_segment, day_part, greatest(show_date - booking_date, 0)::INTEGER AS days_ahead,
        count(*) AS bookings_count, sum(tickets_count)::BIGINT AS tickets_sold
    FROM booking_totals
    WHERE is_paid AND booking_date IS NOT NULL
    GROUP BY ALL
)
WINDOW curve AS (PARTITION BY content_segment, day_part)
