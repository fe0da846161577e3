-- Reference result of the latest policies job.
SELECT id AS policy_id, family_id, validity_from, status FROM family_policy p WHERE validity_to IS NULL
AND validity_from = (SELECT max(validity_from) FROM family_policy q WHERE q.validity_to IS NULL AND q.family_id = p.family_id)
