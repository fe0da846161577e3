-- Reference result of the officer workload job.
WITH pol AS (SELECT * FROM family_policy WHERE validity_to IS NULL AND officer_id IS NOT NULL),
pn AS (SELECT officer_id, count(DISTINCT family_id) AS households, count(*) AS policies,
              count(*) FILTER (WHERE status = 2) AS active_policies
       FROM pol GROUP BY officer_id),
ph AS (SELECT officer_id, count(*) AS photos FROM insuree_photo WHERE validity_to IS NULL GROUP BY officer_id),
pe AS (SELECT upper(trim(s.officer_code)) AS code, count(DISTINCT s.chf_id) AS pending_numbers
       FROM submitted_photo s
       WHERE s.chf_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM insuree i WHERE i.chf_id = s.chf_id)
       GROUP BY 1)
SELECT o.id AS officer_id, o.code AS officer_code,
       coalesce(pn.households, 0) AS households, coalesce(pn.policies, 0) AS policies,
       coalesce(pn.active_policies, 0) AS active_policies, coalesce(ph.photos, 0) AS photos,
       coalesce(pe.pending_numbers, 0) AS pending_numbers
FROM enrollment_officer o
LEFT JOIN pn ON pn.officer_id = o.id
LEFT JOIN ph ON ph.officer_id = o.id
LEFT JOIN pe ON pe.code = o.code
WHERE o.validity_to IS NULL
