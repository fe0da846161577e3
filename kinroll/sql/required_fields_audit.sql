-- Reference result of the required fields audit job.
WITH cur AS (SELECT * FROM insuree WHERE validity_to IS NULL), m AS (SELECT id, CASE WHEN dob IS NULL THEN 'dob' WHEN gender IS NULL OR gender = '' THEN 'gender'
  WHEN status IS NULL OR status = '' THEN 'status' END AS missing_field FROM cur)
SELECT id, missing_field, missing_field IS NULL AS is_valid FROM m
