SELECT table_name, record_key, string_agg(DISTINCT rule_name, ',' ORDER BY rule_name) AS failed_rules,
    updated_at, delivery_date
FROM (SELECT *, unnest(map_keys(checks)) AS rule_name, unnest(map_values(checks)) AS passed FROM silver_checks)
WHERE passed IS NOT TRUE
GROUP BY ALL
