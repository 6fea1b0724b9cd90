-- The winning version of each theater. Descending order puts nulls last.
SELECT * REPLACE (
    parse_date(v.opened_on) AS opened_on,
    parse_time(v.updated_at) AS updated_at
)
FROM accepted_theaters v
QUALIFY row_number() OVER (
    PARTITION BY theater_id
    ORDER BY parse_time(v.updated_at) DESC, delivery_date DESC, theater_name DESC, city DESC, state DESC,
        screens_count DESC, seat_capacity DESC, v.opened_on DESC, is_active DESC
) = 1
