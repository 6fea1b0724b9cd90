SELECT table_name, rule_name,
    count(is_kept) AS checked_rows,
    count(is_kept) FILTER (passed IS NOT TRUE) AS failed_rows,
    count(*) FILTER (NOT is_kept) AS dropped_rows,
    count(*) FILTER (is_kept) AS kept_rows
FROM dropping_rules
LEFT JOIN (
    SELECT table_name, unnest(map_keys(checks)) AS rule_name, unnest(map_values(checks)) AS passed,
        list_bool_and([outcome IS TRUE FOR outcome IN map_values(checks)]) AS is_kept
    FROM bronze_checks
) USING (table_name, rule_name)
WHERE table_name LIKE 'bronze%'
GROUP BY ALL
