-- The non-null top-level values of the archived lines.
SELECT file_name, line_no, feed, delivery_date, entry.key AS field_name, entry.value ->> '$' AS text,
    CASE
        WHEN entry.type IN ('BIGINT', 'UBIGINT') AND try_cast(text AS BIGINT) IS NOT NULL THEN 'bigint'
        WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'double'
        WHEN entry.type = 'BOOLEAN' THEN 'boolean'
        ELSE 'string'
    END AS kind
FROM line_objects, LATERAL json_each(line_text) entry
WHERE entry.type <> 'NULL'
