WITH states AS (
    SELECT customer_id, parse_time(updated_at) AS changed_at, loyalty_tier
    FROM accepted_customers
    WHERE changed_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, changed_at
        ORDER BY delivery_date DESC, full_name DESC, email DESC, phone DESC, city DESC, state DESC, loyalty_tier DESC
    ) = 1
),
runs AS (
    SELECT customer_id, loyalty_tier, min(changed_at) AS valid_from, count(*) AS version_count
    FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY changed_at)
            - row_number() OVER (PARTITION BY customer_id, loyalty_tier ORDER BY changed_at) AS run
        FROM states
    )
    GROUP BY customer_id, loyalty_tier, run
)
SELECT customer_id, valid_from, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
    loyalty_tier, valid_to IS NULL AS is_current, version_count
FROM runs
