WITH holders AS (
    SELECT chf_id, min(id) AS person_id, min(photo_date) AS old_photo_date FROM insuree
    WHERE validity_to IS NULL AND chf_id <> '999999999' GROUP BY chf_id HAVING count(*) = 1
),
submissions AS (
    SELECT h.person_id, h.old_photo_date, s.photo_date, o.id AS officer_id
    FROM submitted_photo s JOIN holders h ON h.chf_id = s.chf_id
        JOIN enrollment_officer o ON o.code = s.officer_code AND o.validity_to IS NULL
)
SELECT person_id, photo_date, min(officer_id) AS officer_id, old_photo_date
FROM submissions s
WHERE photo_date = (SELECT max(photo_date) FROM submissions l WHERE l.person_id = s.person_id)
    AND (old_photo_date IS NULL OR photo_date > old_photo_date)
GROUP BY person_id, photo_date, old_photo_date
