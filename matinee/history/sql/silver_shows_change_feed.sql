WITH gone AS (SELECT * FROM silver_shows__before_cutoff EXCEPT SELECT * FROM silver_shows),
added AS (SELECT * FROM silver_shows EXCEPT SELECT * FROM silver_shows__before_cutoff)
SELECT a.*, if(b.show_id IS NULL, 'delete', 'update_preimage') AS _change_type
FROM gone a LEFT JOIN added b ON a.show_id = b.show_id
UNION ALL
SELECT a.*, if(b.show_id IS NULL, 'insert', 'update_postimage')
FROM added a LEFT JOIN gone b ON a.show_id = b.show_id
