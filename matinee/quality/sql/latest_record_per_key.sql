SELECT feed, record_key, changed_at AS updated_at, delivery_date,
    count(*) OVER (PARTITION BY feed, record_key) AS version_count,
    count(DISTINCT record) OVER (PARTITION BY feed, record_key, changed_at, delivery_date) AS tied_versions
FROM delivered_records
WHERE record_key IS NOT NULL AND required IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY feed, record_key ORDER BY changed_at DESC, delivery_date DESC) = 1
