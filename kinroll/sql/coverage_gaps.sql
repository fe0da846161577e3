-- Reference result of the coverage gaps job.
SELECT p.family_id, p.id AS policy_id, p.product_id, p.expiry_date, i.id AS person_id, i.chf_id
FROM family_policy p
JOIN insuree i ON i.family_id = p.family_id AND i.validity_to IS NULL
WHERE p.validity_to IS NULL AND p.status = 2
  AND EXISTS (SELECT 1 FROM household h WHERE h.id = p.family_id AND h.validity_to IS NULL)
  AND NOT EXISTS (SELECT 1 FROM coverage c
                  WHERE c.validity_to IS NULL AND c.person_id = i.id AND c.policy_id = p.id)
