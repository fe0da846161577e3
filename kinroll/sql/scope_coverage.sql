-- Reference result of the scope coverage job.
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
  WHERE v.type = 'V'), cur AS (SELECT * FROM insuree WHERE validity_to IS NULL), placed AS (
  SELECT p.*, CASE WHEN p.current_village_id <> 0 THEN p.current_village_id END AS own_village,
         h.location_id AS family_village,
         coalesce(CASE WHEN p.current_village_id <> 0 THEN p.current_village_id END, h.location_id) AS place_village
  FROM cur p LEFT JOIN household h ON p.family_id = h.id), visible AS (
  SELECT pl.* FROM placed pl
  LEFT JOIN paths po ON pl.own_village = po.village_id
  LEFT JOIN paths pf ON pl.family_village = pf.village_id
  WHERE po.district_id IN (101, 117, 130) OR pf.district_id IN (101, 117, 130))
SELECT c.id, c.person_id FROM coverage c WHERE c.person_id IN (SELECT id FROM visible)
