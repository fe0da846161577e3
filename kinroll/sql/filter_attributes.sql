-- Reference result of the filter attributes job.
SELECT id, gender, marital FROM insuree WHERE validity_to IS NULL AND gender = 'F' AND marital = 'M' AND email IS NULL AND photo_id IS NOT NULL
