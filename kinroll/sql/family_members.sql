-- Reference result of the family members job.
WITH cur AS (SELECT * FROM insuree WHERE validity_to IS NULL)
SELECT h.uuid AS family_uuid, c.id AS person_id,
       CAST(row_number() OVER (PARTITION BY h.uuid ORDER BY c.head DESC NULLS LAST, c.dob ASC NULLS LAST, c.id) AS INTEGER) AS member_rank,
       c.head, c.dob
FROM household h JOIN cur c ON c.family_id = h.id
