-- Reference result of the clean legacy extract job.
SELECT id, CASE WHEN current_village_id <> 0 THEN current_village_id END AS current_village_id, coalesce(status, 'AC') AS status FROM insuree
