SELECT theater_id, theater_name, city, state, screens_count, seat_capacity,
    rounded(seat_capacity, screens_count) AS avg_seats_per_screen,
    opened_on,
    is_active AS theater_is_active,
    if(city IN ('Mumbai', 'Delhi', 'Bengaluru', 'Hyderabad', 'Chennai', 'Kolkata'), 'metro', 'growth_market')
        AS city_segment,
    updated_at
FROM current_theaters
WHERE screens_count > 0 AND seat_capacity > 0 AND opened_on IS NOT NULL
