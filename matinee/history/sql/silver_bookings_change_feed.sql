WITH gone AS (SELECT * FROM silver_bookings__before_cutoff EXCEPT SELECT * FROM silver_bookings),
added AS (SELECT * FROM silver_bookings EXCEPT SELECT * FROM silver_bookings__before_cutoff)
SELECT a.*, if(b.booking_id IS NULL, 'delete', 'update_preimage') AS _change_type
FROM gone a LEFT JOIN added b ON a.booking_id = b.booking_id AND a.payment_id IS NOT DISTINCT FROM b.payment_id
UNION ALL
SELECT a.*, if(b.booking_id IS NULL, 'insert', 'update_postimage')
FROM added a LEFT JOIN gone b ON a.booking_id = b.booking_id AND a.payment_id IS NOT DISTINCT FROM b.payment_id
