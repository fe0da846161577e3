-- Reference result of the coverage expiring by product job.
SELECT pr.code AS product_code, count(*) AS rows, count(DISTINCT c.person_id) AS people
FROM coverage c LEFT JOIN family_policy p ON p.id = c.policy_id LEFT JOIN product_plan pr ON pr.id = p.product_id
WHERE c.validity_to IS NULL AND c.expiry_date >= DATE '2025-01-01' AND c.expiry_date < DATE '2025-01-01' + INTERVAL 90 DAY
GROUP BY pr.code
