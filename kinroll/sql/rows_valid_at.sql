-- Reference result of the rows valid at job.
SELECT id, coalesce(legacy_id, id) AS entity_id, validity_from, validity_to FROM insuree WHERE validity_from <= TIMESTAMP '2022-06-30 12:00:00' AND (validity_to IS NULL OR validity_to > TIMESTAMP '2022-06-30 12:00:00')
