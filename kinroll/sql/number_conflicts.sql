-- Reference result of the number conflicts job.
WITH cur AS (SELECT * FROM insuree WHERE validity_to IS NULL), holders AS (SELECT chf_id, min(id) AS first_id, arg_min(uuid, id) AS first_uuid FROM cur WHERE chf_id IS NOT NULL AND chf_id <> '' GROUP BY chf_id)
SELECT c.id, c.chf_id, h.first_id AS first_holder_id FROM cur c JOIN holders h ON c.chf_id = h.chf_id WHERE c.id > h.first_id AND c.uuid <> h.first_uuid
