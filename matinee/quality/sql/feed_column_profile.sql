SELECT feed, column_name,
    count(kind) AS row_count,
    count(kind) - count(text) AS null_count,
    if(column_type = 'DOUBLE', count(DISTINCT number), count(DISTINCT text)) AS distinct_count,
    if(column_type = 'VARCHAR', count(*) FILTER (trim(text, ' ') = ''), NULL) AS blank_count,
    if(column_type = 'VARCHAR', max(length(text)), NULL)::INTEGER AS max_length,
    min(number) AS min_value,
    max(number) AS max_value
FROM declared_columns
LEFT JOIN (
    SELECT *, if(kind IN ('BIGINT', 'DOUBLE'), try_cast(text AS DOUBLE), NULL) AS number FROM delivered_values
) USING (feed, column_name)
WHERE column_name <> 'delivery_date'
GROUP BY feed, column_name, column_type
