-- Reference result of the families by officer job.
SELECT id FROM household WHERE validity_to IS NULL AND id IN (SELECT family_id FROM family_policy WHERE officer_id = 1)
