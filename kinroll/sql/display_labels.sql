-- Reference result of the display labels job.
WITH cur AS (SELECT * FROM insuree WHERE validity_to IS NULL)
SELECT c.id, concat_ws(' ', c.chf_id, c.last_name, c.other_names) AS full_label, c.other_names || ' ' || c.last_name AS name_label,
       CASE WHEN o.id IS NULL THEN 'No officer' ELSE o.last_name || ' ' || o.other_names || ' (' || o.code || ')' END AS officer_label,
       strftime(c.dob, '%d/%m/%Y') AS dob_dmy, strftime(c.dob, '%Y/%m/%d') AS dob_ymd
FROM cur c LEFT JOIN insuree_photo ph ON ph.id = c.photo_id LEFT JOIN enrollment_officer o ON o.id = ph.officer_id
