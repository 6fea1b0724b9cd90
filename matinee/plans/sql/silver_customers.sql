SELECT * EXCLUDE (updated_at, delivery_date) REPLACE (lower(email) AS email),
    year(updated_at) - birth_year AS customer_age,
    CASE
        WHEN customer_age < 25 THEN '18_to_24'
        WHEN customer_age < 35 THEN '25_to_34'
        WHEN customer_age < 45 THEN '35_to_44'
        ELSE '45_plus'
    END AS age_band,
    (updated_at::DATE - signup_ts::DATE)::INTEGER AS tenure_days,
    updated_at
FROM current_customers
WHERE contains(email, '@') AND length(phone) >= 10 AND signup_ts IS NOT NULL
