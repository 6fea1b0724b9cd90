SELECT s.*, coalesce(seats, 0) AS seats, coalesce(paid, 0) AS paid, coalesce(revenue, 0) AS revenue,
    coalesce(refund, 0) AS refund
FROM silver_shows s
LEFT JOIN (
    SELECT show_id, sum(sold)::BIGINT AS seats, count(DISTINCT booking_id) FILTER (is_sold) AS paid,
        sum(revenue) AS revenue, sum(refund) AS refund
    FROM sales
    GROUP BY ALL
) USING (show_id)
