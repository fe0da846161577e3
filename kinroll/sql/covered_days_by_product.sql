WITH days AS (
    SELECT DISTINCT p.product_id, c.person_id,
        unnest(generate_series(greatest(c.effective_date, DATE '2016-01-01'),
                               least(coalesce(c.expiry_date, DATE '2024-12-31'), DATE '2024-12-31'),
                               INTERVAL 1 DAY))::DATE AS day
    FROM coverage c LEFT JOIN family_policy p ON p.id = c.policy_id
    WHERE c.validity_to IS NULL AND c.effective_date IS NOT NULL AND c.person_id IS NOT NULL
)
SELECT product_id, date_trunc('month', day)::DATE AS month, count(DISTINCT person_id) AS people,
    count(*) AS covered_days
FROM days GROUP BY ALL
