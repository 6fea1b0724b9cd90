WITH figures(table_name, revenue, refunds, tickets) AS (
    SELECT 'silver_bookings', realized_revenue, effective_refund_amount, sold FROM sales
    UNION ALL SELECT 'gold_executive_kpis', realized_revenue, refund_amount, tickets_sold FROM gold_executive_kpis
    UNION ALL SELECT 'gold_revenue_daily', realized_revenue, refund_amount, tickets_sold FROM gold_revenue_daily
    UNION ALL SELECT 'gold_occupancy_daily', realized_revenue, NULL, booked_seats FROM gold_occupancy_daily
    UNION ALL SELECT 'gold_payment_performance_daily', net_collected_revenue, refund_amount, NULL
        FROM gold_payment_performance_daily
    UNION ALL SELECT 'gold_operational_health_daily', realized_revenue, refund_amount, booked_seats
        FROM gold_operational_health_daily
),
totals AS (
    SELECT table_name, measure, sum(money(figure))::DOUBLE AS total
    FROM (UNPIVOT figures ON revenue, refunds, tickets INTO NAME measure VALUE figure)
    GROUP BY ALL
),
carried AS (
    SELECT table_name, unnest(measures) AS measure
    FROM (VALUES
        ('gold_executive_kpis', ['revenue', 'refunds', 'tickets']),
        ('gold_revenue_daily', ['revenue', 'refunds', 'tickets']),
        ('gold_occupancy_daily', ['revenue', 'tickets']),
        ('gold_payment_performance_daily', ['revenue', 'refunds']),
        ('gold_operational_health_daily', ['revenue', 'refunds', 'tickets'])
    ) gold(table_name, measures)
)
SELECT c.table_name, c.measure, coalesce(gold.total, 0) AS gold_total, coalesce(silver.total, 0) AS silver_total,
    gold_total = silver_total AS is_tied
FROM carried c
LEFT JOIN totals gold ON gold.measure = c.measure AND gold.table_name = c.table_name
LEFT JOIN totals silver ON silver.measure = c.measure AND silver.table_name = 'silver_bookings'
