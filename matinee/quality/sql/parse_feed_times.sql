SELECT feed, column_name,
    count(kind) - count(text) AS null_count,
    count(text) - count(instant) AS unreadable_count,
    count(instant) AS parsed_count,
    count(DISTINCT instant) AS distinct_values,
    min(instant) AS earliest,
    max(instant) AS latest
FROM (
    SELECT *, parse_time(text) AS instant
    FROM declared_columns LEFT JOIN delivered_values USING (feed, column_name)
    WHERE column_name IN ('updated_at', 'signup_ts', 'show_start_ts', 'show_end_ts', 'booked_at', 'payment_ts')
    UNION ALL
    SELECT *, parse_date(text)::TIMESTAMP
    FROM declared_columns LEFT JOIN delivered_values USING (feed, column_name)
    WHERE column_name IN ('opened_on', 'release_date', 'show_date')
)
GROUP BY ALL
