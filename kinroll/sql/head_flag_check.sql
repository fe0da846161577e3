-- Reference result of the head flag check job.
WITH cur AS (SELECT * FROM insuree WHERE validity_to IS NULL)
SELECT c.id, CASE WHEN h.id IS NULL THEN NULL ELSE coalesce(h.head_person_id = c.id, false) END AS is_family_head, c.head AS stored_head
FROM cur c LEFT JOIN household h ON c.family_id = h.id
