SELECT * FROM (
    SELECT 'bronze_theaters', count(*), NULL FROM accepted_theaters
    UNION ALL SELECT 'bronze_movies', count(*), NULL FROM accepted_movies
    UNION ALL SELECT 'bronze_customers', count(*), NULL FROM accepted_customers
    UNION ALL SELECT 'bronze_shows', count(*), NULL FROM accepted_shows
    UNION ALL SELECT 'bronze_bookings', count(*), NULL FROM accepted_bookings
    UNION ALL SELECT 'bronze_payments', count(*), NULL FROM accepted_payments
    UNION ALL SELECT 'silver_theaters', count(*), NULL FROM silver_theaters
    UNION ALL SELECT 'silver_movies', count(*), NULL FROM silver_movies
    UNION ALL SELECT 'silver_customers', count(*), NULL FROM silver_customers
    UNION ALL SELECT 'silver_payments', count(*), NULL FROM silver_payments
    UNION ALL SELECT 'silver_shows', count(*), NULL FROM silver_shows
    UNION ALL SELECT 'silver_bookings', count(*), sum(money(realized_revenue))::DOUBLE
        FROM silver_bookings
    UNION ALL SELECT 'gold_executive_kpis', count(*), sum(money(realized_revenue))::DOUBLE
        FROM gold_executive_kpis
    UNION ALL SELECT 'gold_revenue_daily', count(*), sum(money(realized_revenue))::DOUBLE
        FROM gold_revenue_daily
    UNION ALL SELECT 'gold_payment_performance_daily', count(*), sum(money(net_collected_revenue))::DOUBLE
        FROM gold_payment_performance_daily
    UNION ALL SELECT 'gold_occupancy_daily', count(*), sum(money(realized_revenue))::DOUBLE
        FROM gold_occupancy_daily
    UNION ALL SELECT 'gold_operational_health_daily', count(*), sum(money(realized_revenue))::DOUBLE
        FROM gold_operational_health_daily
) totals(table_name, row_count, revenue)
