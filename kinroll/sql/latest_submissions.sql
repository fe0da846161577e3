-- Reference result of the latest submissions job.
SELECT officer_code, chf_id, max(photo_date) AS latest_photo_date FROM submitted_photo WHERE photo_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30' GROUP BY officer_code, chf_id
