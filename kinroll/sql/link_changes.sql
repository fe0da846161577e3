-- Reference result of the link changes job.
WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY seq) AS _rn FROM change_request) WHERE _rn = 1),
n AS (SELECT request_id, lower(u) AS u FROM (SELECT request_id, person_uuid AS u FROM r UNION ALL SELECT request_id, family_uuid FROM r
      UNION ALL SELECT request_id, unnest(target_uuids) FROM r) WHERE u IS NOT NULL)
SELECT DISTINCT n.request_id, 'person' AS entity, i.id AS entity_id FROM n JOIN insuree i ON lower(i.uuid) = n.u AND i.validity_to IS NULL
UNION
SELECT DISTINCT n.request_id, 'family' AS entity, h.id AS entity_id FROM n JOIN household h ON lower(h.uuid) = n.u AND h.validity_to IS NULL
