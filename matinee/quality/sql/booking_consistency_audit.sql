SELECT DISTINCT booking_id, show_id, booked_at, net_amount,
    concat_ws(',',
        if(money(net_amount) <> money(gross_amount) - money(discount_amount) + money(convenience_fee),
            'amounts_add_up', NULL),
        if(booked_at > s.show_start_ts, 'booked_before_start', NULL),
        if(money(gross_amount) <> money(s.base_price) * tickets_count, 'gross_is_list_price', NULL),
        if(b.movie_id <> s.movie_id, 'movie_is_that_of_show', NULL),
        if(b.theater_id <> s.theater_id, 'theater_is_that_of_show', NULL)
    ) AS failed_rules
FROM silver_bookings b
JOIN silver_shows s USING (show_id)
WHERE failed_rules <> ''
