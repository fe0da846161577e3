-- Reference result of the duplicate coverage job.
SELECT person_id, policy_id, count(*) AS copies, min(id) AS first_id FROM coverage WHERE validity_to IS NULL GROUP BY person_id, policy_id HAVING count(*) >= 2
