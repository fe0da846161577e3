-- Reference result of the hide placeholder persons job.
SELECT id, chf_id FROM insuree WHERE chf_id IS NULL OR chf_id <> '999999999'
