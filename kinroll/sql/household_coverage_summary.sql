-- Reference result of the household coverage summary job.
WITH cur AS (SELECT * FROM insuree WHERE validity_to IS NULL), pol AS (SELECT * FROM family_policy WHERE validity_to IS NULL)
SELECT h.id AS family_id,
  (SELECT count(*) FROM cur c WHERE c.family_id = h.id) AS members,
  (SELECT count(*) FROM pol WHERE pol.family_id = h.id) AS policies,
  (SELECT count(*) FROM pol WHERE pol.family_id = h.id AND pol.status = 2) AS active_policies,
  (SELECT count(DISTINCT c.id) FROM cur c JOIN coverage cv ON cv.person_id = c.id AND cv.validity_to IS NULL
     JOIN pol ON pol.id = cv.policy_id AND pol.family_id = h.id WHERE c.family_id = h.id) AS covered_members
FROM household h WHERE h.validity_to IS NULL
