-- Reference result of the photos due at renewal job.
WITH cur AS (SELECT * FROM insuree WHERE validity_to IS NULL)
SELECT DISTINCT r.id AS renewal_id, c.id AS person_id
FROM policy_renewal r JOIN insuree rp ON rp.id = r.person_id
JOIN cur c ON c.family_id = rp.family_id
WHERE EXISTS (SELECT 1 FROM insuree_photo ph WHERE ph.person_id = c.id)
  AND (c.photo_date IS NULL OR c.photo_date <= DATE '2020-01-01'
       OR (c.photo_date <= DATE '2024-01-01' AND c.dob > DATE '2007-01-01'))
