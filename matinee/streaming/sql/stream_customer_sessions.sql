WITH marked AS (
    SELECT *, booked_at > lag(booked_at) OVER (PARTITION BY customer_id ORDER BY booked_at) + INTERVAL 30 MINUTE
        AS opens_session
    FROM (SELECT DISTINCT customer_id, booking_id, booked_at FROM booking_events WHERE customer_id IS NOT NULL)
)
SELECT customer_id, min(booked_at) AS session_start, max(booked_at) AS session_end, count(*) AS event_count
FROM (
    SELECT *, count(*) FILTER (opens_session) OVER (PARTITION BY customer_id ORDER BY booked_at) AS session_no
    FROM marked
)
GROUP BY customer_id, session_no
