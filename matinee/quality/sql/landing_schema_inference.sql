SELECT feed, field_name,
    CASE
        WHEN count(DISTINCT kind) = 1 THEN min(kind)
        WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(*) AS value_count,
    min(delivery_date) AS first_delivery,
    EXISTS (SELECT * FROM declared_columns d WHERE d.feed = v.feed AND column_name = field_name) AS is_declared
FROM line_values v
GROUP BY feed, field_name
