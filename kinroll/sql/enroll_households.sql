-- Reference result of enrolling all households anew.
WITH p AS (
  SELECT i.id, i.family_id, i.chf_id, i.photo_id, coalesce(i.id = h.head_person_id, false) AS is_head,
    CASE WHEN i.dob IS NULL OR i.gender IS NULL OR i.gender = '' THEN 'missing'
         WHEN length(i.chf_id) > 12 OR length(i.last_name) > 100 OR length(i.other_names) > 100 OR length(i.email) > 100
           OR length(i.phone) > 50 OR (i.id = h.head_person_id AND length(h.address) > 200) THEN 'too_long'
         WHEN coalesce(i.status, 'AC') <> 'AC' AND NOT (i.status IN ('IN', 'DE') AND EXISTS (
           SELECT 1 FROM status_reason r WHERE r.validity_to IS NULL AND r.id = i.status_reason_id AND r.status_type = i.status))
           THEN 'wrong_status' END AS own
  FROM insuree i JOIN household h ON h.id = i.family_id AND h.validity_to IS NULL WHERE i.validity_to IS NULL),
heads AS (
  SELECT *, own IS NULL AND (chf_id IS NULL OR row_number() OVER (PARTITION BY chf_id, own IS NULL ORDER BY family_id) = 1) AS ok
  FROM p WHERE is_head),
members AS (
  SELECT *, family_id IN (SELECT family_id FROM heads WHERE ok) AS housed FROM p WHERE NOT is_head),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY chf_id, own IS NULL AND housed ORDER BY id) AS turn FROM members),
told AS (
  SELECT id, family_id, photo_id, CASE WHEN own IS NOT NULL THEN own WHEN ok THEN 'enrolled' ELSE 'number_taken' END AS outcome FROM heads
  UNION ALL
  SELECT id, family_id, photo_id, CASE WHEN NOT housed THEN 'no_household' WHEN own IS NOT NULL THEN own
    WHEN chf_id IS NOT NULL AND (turn > 1 OR EXISTS (SELECT 1 FROM heads h WHERE h.ok AND h.chf_id = ranked.chf_id)) THEN 'number_taken'
    ELSE 'enrolled' END FROM ranked)
SELECT id AS person_id, family_id, outcome, outcome = 'enrolled' AND EXISTS (
  SELECT 1 FROM insuree_photo f WHERE f.id = told.photo_id AND f.photo <> '') AS photo_saved FROM told
