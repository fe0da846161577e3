WITH policies AS (SELECT * FROM family_policy WHERE validity_to IS NULL),
ended AS (
    SELECT product_id, date_trunc('month', expiry_date)::DATE AS month,
        EXISTS (SELECT 1 FROM policies n WHERE n.family_id = p.family_id AND n.start_date > p.start_date
                AND n.start_date <= p.expiry_date + 90) AS renewed
    FROM policies p WHERE expiry_date + 90 < DATE '2025-01-01'
)
SELECT product_id, month, count(*) AS ended, count(*) FILTER (renewed) AS renewed,
    count(*) FILTER (renewed) / count(*) AS rate
FROM ended GROUP BY ALL
