-- Reference result of the duplicate submissions job.
WITH pairs AS (SELECT DISTINCT s.chf_id, o.id AS officer_id FROM (SELECT DISTINCT chf_id, officer_code FROM submitted_photo) s
  JOIN enrollment_officer o ON o.code = s.officer_code AND o.validity_to IS NULL)
SELECT chf_id, officer_id, CAST(officer_id = min(officer_id) OVER (PARTITION BY chf_id) AS INTEGER) AS is_original FROM pairs
