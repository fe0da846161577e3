-- Reference result of the suspend coverage job.
WITH cur AS (SELECT * FROM insuree WHERE validity_to IS NULL), r AS (SELECT request_id, lower(json_extract_string(try_cast(payload AS JSON), '$.uuid')) AS u,
        json_extract_string(try_cast(payload AS JSON), '$.status') AS st,
        try_cast(json_extract_string(try_cast(payload AS JSON), '$.status_date') AS DATE) AS sd
      FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY seq) AS _rn FROM change_request WHERE kind = 'upsert_person') WHERE _rn = 1) WHERE json_type(try_cast(payload AS JSON)) = 'OBJECT'),
ends AS (SELECT c.id AS person_id, min(r.sd) AS d FROM r JOIN cur c ON lower(c.uuid) = r.u WHERE r.st IN ('IN', 'DE') AND r.sd IS NOT NULL GROUP BY c.id)
SELECT cv.id, cv.person_id, least(cv.expiry_date, e.d) AS expiry_date FROM coverage cv JOIN ends e ON e.person_id = cv.person_id
WHERE cv.validity_to IS NULL AND (cv.expiry_date IS NULL OR e.d < cv.expiry_date)
