SELECT *, tickets_sold / nullif(sum(tickets_sold) OVER (PARTITION BY loyalty_tier, age_band), 0)
    / nullif(sum(tickets_sold) OVER (PARTITION BY genre) / nullif(sum(tickets_sold) OVER (), 0), 0) AS genre_index
FROM (
    SELECT loyalty_tier, age_band, genre, count(DISTINCT customer_id) FILTER (is_sold) AS active_customers,
        sum(sold)::BIGINT AS tickets_sold, sum(revenue)::DOUBLE AS realized_revenue
    FROM sales
    GROUP BY ALL
)
