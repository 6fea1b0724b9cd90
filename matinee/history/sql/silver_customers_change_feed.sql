WITH gone AS (SELECT * FROM silver_customers__before_cutoff EXCEPT SELECT * FROM silver_customers),
added AS (SELECT * FROM silver_customers EXCEPT SELECT * FROM silver_customers__before_cutoff)
SELECT a.*, if(b.customer_id IS NULL, 'delete', 'update_preimage') AS _change_type
FROM gone a LEFT JOIN added b ON a.customer_id = b.customer_id
UNION ALL
SELECT a.*, if(b.customer_id IS NULL, 'insert', 'update_postimage')
FROM added a LEFT JOIN gone b ON a.customer_id = b.customer_id
