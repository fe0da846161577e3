-- Reference result of the status rules audit job.
WITH cur AS (SELECT * FROM insuree WHERE validity_to IS NULL)
SELECT c.id, coalesce(c.status, 'AC') AS status,
  CASE WHEN coalesce(c.status, 'AC') NOT IN ('AC', 'IN', 'DE') THEN 'unknown_status'
       WHEN coalesce(c.status, 'AC') IN ('IN', 'DE') AND NOT EXISTS (SELECT 1 FROM status_reason r WHERE r.validity_to IS NULL AND r.id = c.status_reason_id AND r.status_type = coalesce(c.status, 'AC')) THEN 'wrong_reason' END AS rule_failed
FROM cur c
