-- Reference result of the officer status job.
SELECT id, CASE WHEN CAST(works_to AS DATE) <= DATE '2025-01-01' THEN 'N' ELSE 'A' END AS status FROM enrollment_officer
