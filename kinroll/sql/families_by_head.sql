-- Reference result of the families by head job.
WITH cur AS (SELECT * FROM insuree WHERE validity_to IS NULL)
SELECT id, head_person_id FROM household WHERE validity_to IS NULL AND head_person_id IN (SELECT id FROM cur WHERE gender = 'F' AND dob < DATE '1970-01-01')
