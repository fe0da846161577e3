-- Reference result of the missing photo counts by district job.
WITH r AS (WITH lv AS (SELECT * FROM area WHERE legacy_id IS NULL),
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
hh AS (SELECT h.id, p.district_name, p.ward_name, p.village_name FROM household h JOIN paths p ON h.location_id = p.village_id WHERE h.validity_to IS NULL AND p.all_current),
rows AS (
  SELECT c.chf_id, c.last_name, c.other_names, c.gender, c.head, hh.district_name, hh.ward_name, hh.village_name,
         o.code AS officer_code, o.last_name AS officer_last_name, o.other_names AS officer_other_names, o.works_to
  FROM cur c JOIN hh ON c.family_id = hh.id
  LEFT JOIN insuree_photo ph ON ph.person_id = c.id
  LEFT JOIN family_policy fp ON fp.family_id = hh.id
  LEFT JOIN enrollment_officer o ON o.id = fp.officer_id
  WHERE ph.validity_to IS NULL AND fp.validity_to IS NULL AND (ph.filename IS NULL OR trim(ph.filename) = '')),
d AS (SELECT DISTINCT * FROM rows)
SELECT chf_id, last_name, other_names, gender, head, district_name, ward_name, village_name, officer_code, officer_last_name, officer_other_names,
       CASE WHEN CAST(works_to AS DATE) <= DATE '2025-01-01' THEN 'N' ELSE 'A' END AS officer_status
FROM d)
SELECT district_name, count(*) AS report_rows, count(DISTINCT chf_id) AS people FROM r GROUP BY district_name
