-- Reference result of the unenrolled submissions job.
SELECT chf_id, officer_code, photo_date FROM submitted_photo s WHERE NOT EXISTS (SELECT 1 FROM insuree i WHERE i.chf_id = s.chf_id)
