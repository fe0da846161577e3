-- Reference result of the pending enrollment report job.
WITH s AS (SELECT * FROM submitted_photo sp WHERE NOT EXISTS (SELECT 1 FROM insuree i WHERE i.chf_id = sp.chf_id)
  AND photo_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'),
j AS (SELECT o.id AS officer_id, o.code AS officer_code, o.last_name AS officer_last_name, o.other_names AS officer_other_names, o.works_to,
        s.chf_id, max(s.photo_date) AS photo_date
      FROM s JOIN enrollment_officer o ON o.code = s.officer_code AND o.validity_to IS NULL GROUP BY ALL),
m AS (SELECT *, CAST(officer_id = min(officer_id) OVER (PARTITION BY chf_id) AS INTEGER) AS is_original FROM j)
SELECT officer_id, officer_code, officer_last_name, officer_other_names, chf_id, photo_date,
  CASE WHEN is_original = 1 THEN '' ELSE 'Duplicated' END AS duplicate_label, is_original,
  CASE WHEN CAST(works_to AS DATE) <= DATE '2025-01-01' THEN 'N' ELSE 'A' END AS officer_status FROM m
