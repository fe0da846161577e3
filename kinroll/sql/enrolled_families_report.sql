-- Reference result of the enrolled families report job.
WITH lv AS (SELECT * FROM area WHERE legacy_id IS NULL),
paths AS (
  SELECT v.id AS village_id, v.uuid AS village_uuid, v.code AS village_code, v.name AS village_name,
         w.id AS ward_id, w.code AS ward_code, w.name AS ward_name,
         d.id AS district_id, d.code AS district_code, d.name AS district_name,
         r.id AS region_id, r.code AS region_code, r.name AS region_name,
         (v.validity_to IS NULL AND w.id IS NOT NULL AND w.validity_to IS NULL
          AND d.id IS NOT NULL AND d.validity_to IS NULL
          AND r.id IS NOT NULL AND r.validity_to IS NULL) AS all_current
  FROM lv v LEFT JOIN lv w ON v.parent_id = w.id
            LEFT JOIN lv d ON w.parent_id = d.id
            LEFT JOIN lv r ON d.parent_id = r.id
  WHERE v.type = 'V'), cur AS (SELECT * FROM insuree WHERE validity_to IS NULL),
pol AS (SELECT * FROM family_policy WHERE validity_to IS NULL),
latest AS (SELECT * FROM pol WHERE validity_from = (SELECT max(validity_from) FROM pol q WHERE q.family_id = pol.family_id))
SELECT c.id AS person_id, fp.id AS policy_id, p.region_name, p.district_name, p.ward_name, p.village_name,
       hd.head AS is_head, c.head AS member_is_head, c.chf_id, c.last_name, c.other_names, CAST(c.validity_from AS DATE) AS enroll_date,
       CASE fp.status WHEN 1 THEN 'Idle' WHEN 2 THEN 'Active' WHEN 4 THEN 'Suspended' WHEN 8 THEN 'Expired' END AS policy_status
FROM cur c JOIN household h ON c.family_id = h.id JOIN paths p ON p.village_id = h.location_id
LEFT JOIN insuree hd ON hd.id = h.head_person_id AND hd.legacy_id IS NULL
LEFT JOIN family_policy fp0 ON fp0.family_id = h.id
LEFT JOIN latest fp ON fp.id = fp0.id
WHERE h.location_id = 10001 AND p.all_current AND CAST(c.validity_from AS DATE) BETWEEN DATE '2019-01-01' AND DATE '2021-12-31'
  AND (fp0.id IS NULL OR fp.id IS NOT NULL)
