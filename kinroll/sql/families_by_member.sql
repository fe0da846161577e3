-- Reference result of the families by member job.
WITH cur AS (SELECT * FROM insuree WHERE validity_to IS NULL)
SELECT id FROM household WHERE validity_to IS NULL AND id IN (SELECT family_id FROM cur WHERE gender = 'M' AND dob < DATE '1960-01-01' AND family_id IS NOT NULL)
