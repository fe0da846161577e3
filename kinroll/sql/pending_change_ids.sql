-- Reference result of the pending change ids job.
WITH cur AS (SELECT * FROM insuree WHERE validity_to IS NULL), named AS (
  SELECT DISTINCT request_id, client_change_id, seq, status, lower(u) AS u FROM (
    SELECT request_id, client_change_id, seq, status, person_uuid AS u FROM change_request
    UNION ALL SELECT request_id, client_change_id, seq, status, unnest(target_uuids) AS u FROM change_request) x
  WHERE u IS NOT NULL),
firsts AS (SELECT u, arg_min(client_change_id, seq) AS pending_change_id FROM named WHERE status = 0 AND client_change_id IS NOT NULL GROUP BY u)
SELECT c.id, f.pending_change_id FROM cur c LEFT JOIN firsts f ON lower(c.uuid) = f.u
