-- Every value of every delivered row, as text, with the type of its column.
SELECT 'theaters' AS feed, column_name, cell.* FROM (
    UNPIVOT (SELECT {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} AS '\0' FROM raw_theaters)
    ON COLUMNS(*) INTO NAME column_name VALUE cell
)
UNION ALL
SELECT 'movies' AS feed, column_name, cell.* FROM (
    UNPIVOT (SELECT {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} AS '\0' FROM raw_movies)
    ON COLUMNS(*) INTO NAME column_name VALUE cell
)
UNION ALL
SELECT 'customers' AS feed, column_name, cell.* FROM (
    UNPIVOT (SELECT {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} AS '\0' FROM raw_customers)
    ON COLUMNS(*) INTO NAME column_name VALUE cell
)
UNION ALL
SELECT 'shows' AS feed, column_name, cell.* FROM (
    UNPIVOT (SELECT {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} AS '\0' FROM raw_shows)
    ON COLUMNS(*) INTO NAME column_name VALUE cell
)
UNION ALL
SELECT 'bookings' AS feed, column_name, cell.* FROM (
    UNPIVOT (SELECT {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} AS '\0' FROM raw_bookings)
    ON COLUMNS(*) INTO NAME column_name VALUE cell
)
UNION ALL
SELECT 'payments' AS feed, column_name, cell.* FROM (
    UNPIVOT (SELECT {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} AS '\0' FROM raw_payments)
    ON COLUMNS(*) INTO NAME column_name VALUE cell
)
