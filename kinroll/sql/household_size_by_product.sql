WITH sizes AS (SELECT h.id, (SELECT count(*) FROM insuree i WHERE i.family_id = h.id AND i.validity_to IS NULL) AS members
               FROM (SELECT DISTINCT id FROM household WHERE validity_to IS NULL) h),
held AS (SELECT DISTINCT family_id, product_id FROM family_policy
         WHERE validity_to IS NULL AND product_id IS NOT NULL AND coalesce(status, 0) NOT IN (4, 8))
SELECT held.product_id, p.code AS product_code, p.max_members, s.members, count(*) AS households
FROM held JOIN sizes s ON s.id = held.family_id
LEFT JOIN (SELECT DISTINCT id, code, max_members FROM product_plan) p ON p.id = held.product_id
GROUP BY ALL
