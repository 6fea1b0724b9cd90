WITH faults AS (
    SELECT file_name, line_no, 'malformed' AS problem, NULL AS field_name
    FROM landing_lines
    ANTI JOIN line_objects USING (file_name, line_no)
    WHERE regexp_matches(line_text, '\S') AND feed IN (SELECT feed FROM declared_columns)
    UNION ALL
    SELECT file_name, line_no, 'wrong_type', field_name
    FROM line_values v
    JOIN declared_columns d ON d.feed = v.feed AND column_name = field_name
    WHERE column_type NOT IN ('VARCHAR', upper(kind)) AND NOT (column_type = 'DOUBLE' AND kind = 'bigint')
    UNION ALL
    SELECT file_name, line_no, 'missing_required', field_name
    FROM line_objects
    JOIN (SELECT feed, column_name AS field_name FROM declared_columns WHERE is_required) USING (feed)
    ANTI JOIN line_values USING (file_name, line_no, field_name)
)
SELECT file_name, line_no, problem, feed, string_agg(field_name, ',' ORDER BY field_name) AS field_names, line_text
FROM faults
JOIN landing_lines USING (file_name, line_no)
GROUP BY ALL
