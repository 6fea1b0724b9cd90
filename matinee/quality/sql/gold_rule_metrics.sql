SELECT *, checked_rows AS kept_rows
FROM (
    SELECT 'gold_executive_kpis', 'positive_ticket_volume', count(*),
        count(*) FILTER ((tickets_sold >= 0) IS NOT TRUE)
    FROM gold_executive_kpis
    UNION ALL
    SELECT 'gold_revenue_daily', 'non_negative_realized_revenue', count(*),
        count(*) FILTER ((realized_revenue >= 0) IS NOT TRUE)
    FROM gold_revenue_daily
    UNION ALL
    SELECT 'gold_payment_performance_daily', 'valid_attempt_count', count(*),
        count(*) FILTER ((payment_attempts >= successful_payments) IS NOT TRUE)
    FROM gold_payment_performance_daily
    UNION ALL
    SELECT 'gold_occupancy_daily', 'valid_capacity', count(*),
        count(*) FILTER ((total_capacity >= booked_seats) IS NOT TRUE)
    FROM gold_occupancy_daily
    UNION ALL
    SELECT 'gold_operational_health_daily', 'valid_show_volume', count(*),
        count(*) FILTER ((total_shows >= cancelled_shows) IS NOT TRUE)
    FROM gold_operational_health_daily
) counted(table_name, rule_name, checked_rows, failed_rows)
