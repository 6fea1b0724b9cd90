-- The winning version of each show. Descending order puts nulls last.
SELECT * REPLACE (
    parse_date(v.show_date) AS show_date,
    parse_time(v.show_start_ts) AS show_start_ts,
    parse_time(v.show_end_ts) AS show_end_ts,
    parse_time(v.updated_at) AS updated_at
)
FROM accepted_shows v
QUALIFY row_number() OVER (
    PARTITION BY show_id
    ORDER BY parse_time(v.updated_at) DESC, delivery_date DESC, theater_id DESC, screen_id DESC, movie_id DESC,
        v.show_date DESC, v.show_start_ts DESC, v.show_end_ts DESC, show_format DESC,
        show_language DESC, base_price DESC, available_seats DESC, show_status DESC
) = 1
