-- Reference result of the hide placeholder families job.
SELECT id FROM household h WHERE validity_to IS NULL AND NOT EXISTS (SELECT 1 FROM insuree i WHERE i.family_id = h.id AND i.chf_id = '999999999')
