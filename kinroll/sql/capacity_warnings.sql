-- Reference result of the capacity warnings job.
WITH m AS (SELECT family_id, count(*) AS n FROM insuree WHERE validity_to IS NULL AND family_id IS NOT NULL GROUP BY family_id)
SELECT p.id AS policy_id, pr.code AS product_code, p.start_date, pr.max_members, coalesce(m.n, 0) AS member_count
FROM family_policy p JOIN product_plan pr ON pr.id = p.product_id LEFT JOIN m ON m.family_id = p.family_id
WHERE p.validity_to IS NULL AND p.status NOT IN (4, 8) AND pr.max_members IS NOT NULL AND coalesce(m.n, 0) >= pr.max_members
