-- Reference result of the poverty filter job.
SELECT id, poverty FROM household WHERE validity_to IS NULL AND coalesce(poverty, false) = false
