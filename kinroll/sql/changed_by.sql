-- Reference result of the changed by job.
WITH cur AS (SELECT * FROM insuree WHERE validity_to IS NULL), named AS (
  SELECT DISTINCT request_id, client_change_id, seq, status, lower(u) AS u FROM (
    SELECT request_id, client_change_id, seq, status, person_uuid AS u FROM change_request
    UNION ALL SELECT request_id, client_change_id, seq, status, unnest(target_uuids) AS u FROM change_request) x
  WHERE u IS NOT NULL)
SELECT DISTINCT n.client_change_id, c.id AS person_id FROM named n JOIN cur c ON lower(c.uuid) = n.u WHERE n.client_change_id IS NOT NULL
