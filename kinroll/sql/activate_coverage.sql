-- Reference result of the activate coverage job.
WITH cur AS (SELECT * FROM insuree WHERE validity_to IS NULL), r AS (SELECT request_id, lower(json_extract_string(try_cast(payload AS JSON), '$.uuid')) AS u,
        json_extract_string(try_cast(payload AS JSON), '$.status') AS st,
        try_cast(json_extract_string(try_cast(payload AS JSON), '$.status_date') AS DATE) AS sd
      FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY seq) AS _rn FROM change_request WHERE kind = 'upsert_person') WHERE _rn = 1) WHERE json_type(try_cast(payload AS JSON)) = 'OBJECT'),
persons AS (SELECT DISTINCT c.id AS person_id, c.family_id FROM r JOIN cur c ON lower(c.uuid) = r.u WHERE (r.st IS NULL OR r.st = 'AC') AND c.family_id IS NOT NULL)
SELECT DISTINCT p.person_id, fp.id AS policy_id, fp.enroll_date AS enrollment_date, fp.start_date, DATE '2025-01-01' AS effective_date, fp.expiry_date, fp.offline
FROM persons p JOIN family_policy fp ON fp.family_id = p.family_id AND fp.validity_to IS NULL AND fp.expiry_date >= DATE '2025-01-01'
WHERE NOT EXISTS (SELECT 1 FROM coverage cv WHERE cv.validity_to IS NULL AND cv.person_id = p.person_id AND cv.policy_id = fp.id AND cv.expiry_date >= fp.expiry_date)
