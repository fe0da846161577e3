-- Reference result of the list officers job.
SELECT id, code, last_name, other_names, location_id, works_to FROM enrollment_officer WHERE validity_to IS NULL
