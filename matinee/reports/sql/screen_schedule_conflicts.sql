SELECT a.show_id AS show_id_a, b.show_id AS show_id_b, theater_id, screen_id,
    greatest(a.show_start_ts, b.show_start_ts) AS overlap_start, least(a.show_end_ts, b.show_end_ts) AS overlap_end
FROM silver_shows a
JOIN silver_shows b USING (theater_id, screen_id)
WHERE a.show_id < b.show_id AND overlap_start < overlap_end
    AND a.show_status IS DISTINCT FROM 'CANCELLED' AND b.show_status IS DISTINCT FROM 'CANCELLED'
