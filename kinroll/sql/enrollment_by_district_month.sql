-- Reference result of the enrollment by district month job.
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
  WHERE v.type = 'V'), cur AS (SELECT * FROM insuree WHERE validity_to IS NULL)
SELECT p.district_id, CAST(date_trunc('month', c.validity_from) AS DATE) AS month, count(*) AS people
FROM cur c LEFT JOIN household h ON h.id = c.family_id LEFT JOIN paths p ON p.village_id = h.location_id
GROUP BY 1, 2
