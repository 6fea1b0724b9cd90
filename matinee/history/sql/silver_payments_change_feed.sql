WITH gone AS (SELECT * FROM silver_payments__before_cutoff EXCEPT SELECT * FROM silver_payments),
added AS (SELECT * FROM silver_payments EXCEPT SELECT * FROM silver_payments__before_cutoff)
SELECT a.*, if(b.payment_id IS NULL, 'delete', 'update_preimage') AS _change_type
FROM gone a LEFT JOIN added b ON a.payment_id = b.payment_id
UNION ALL
SELECT a.*, if(b.payment_id IS NULL, 'insert', 'update_postimage')
FROM added a LEFT JOIN gone b ON a.payment_id = b.payment_id
