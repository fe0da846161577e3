-- Reference result of the policy status labels job.
SELECT id, status, CASE status WHEN 1 THEN 'Idle' WHEN 2 THEN 'Active' WHEN 4 THEN 'Suspended' WHEN 8 THEN 'Expired' END AS status_label FROM family_policy
