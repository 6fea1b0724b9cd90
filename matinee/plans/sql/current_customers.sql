-- The winning version of each customer. Descending order puts nulls last.
SELECT * REPLACE (
    parse_time(v.signup_ts) AS signup_ts,
    parse_time(v.updated_at) AS updated_at
)
FROM accepted_customers v
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY parse_time(v.updated_at) DESC, delivery_date DESC, full_name DESC, email DESC, phone DESC,
        city DESC, state DESC, loyalty_tier DESC, marketing_opt_in DESC, v.signup_ts DESC,
        birth_year DESC
) = 1
