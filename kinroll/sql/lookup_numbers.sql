-- Reference result of the lookup numbers job.
SELECT id, chf_id FROM insuree WHERE validity_to IS NULL AND chf_id IN (SELECT DISTINCT chf_id FROM submitted_photo WHERE chf_id IS NOT NULL AND length(chf_id) <= 9 AND regexp_full_match(chf_id, '[A-Za-z0-9]+'))
