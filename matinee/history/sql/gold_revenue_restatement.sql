WITH both_versions AS (
    SELECT g AS whole_row, *, false AS is_new FROM gold_revenue_daily__before_cutoff g
    UNION ALL
    SELECT g, *, true FROM gold_revenue_daily g
),
compared AS (
    SELECT booking_date, bool_and(is_new) AS is_added, NOT bool_or(is_new) AS is_removed,
        count(DISTINCT whole_row) > 1 AS is_changed,
        sum(if(is_new, 0, money(realized_revenue))) AS was, sum(if(is_new, money(realized_revenue), 0)) AS now
    FROM both_versions
    GROUP BY booking_date, city, state, city_segment, genre, language, booking_channel
)
SELECT booking_date,
    count(*) FILTER (is_added) AS added_rows,
    count(*) FILTER (is_removed) AS removed_rows,
    count(*) FILTER (is_changed) AS changed_rows,
    sum(was)::DOUBLE AS old_revenue,
    sum(now)::DOUBLE AS new_revenue,
    sum(now - was)::DOUBLE AS revenue_change
FROM compared
GROUP BY ALL
HAVING bool_or(is_added OR is_removed OR is_changed)
