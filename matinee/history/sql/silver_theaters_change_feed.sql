WITH gone AS (SELECT * FROM silver_theaters__before_cutoff EXCEPT SELECT * FROM silver_theaters),
added AS (SELECT * FROM silver_theaters EXCEPT SELECT * FROM silver_theaters__before_cutoff)
SELECT a.*, if(b.theater_id IS NULL, 'delete', 'update_preimage') AS _change_type
FROM gone a LEFT JOIN added b ON a.theater_id = b.theater_id
UNION ALL
SELECT a.*, if(b.theater_id IS NULL, 'insert', 'update_postimage')
FROM added a LEFT JOIN gone b ON a.theater_id = b.theater_id
