-- Reference result of the cancel coverage job.
WITH cur AS (SELECT * FROM insuree WHERE validity_to IS NULL), r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY seq) AS _rn FROM change_request WHERE kind = 'remove_persons') WHERE _rn = 1),
named AS (SELECT DISTINCT lower(unnest(target_uuids)) AS u FROM r WHERE coalesce(cancel_policies, false)),
people AS (SELECT id FROM cur WHERE lower(uuid) IN (SELECT u FROM named))
SELECT id, person_id, DATE '2025-01-01' AS expiry_date FROM coverage
WHERE person_id IN (SELECT id FROM people) AND (expiry_date IS NULL OR expiry_date > DATE '2025-01-01')
