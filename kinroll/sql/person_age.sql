-- Reference result of the person age job.
WITH cur AS (SELECT * FROM insuree WHERE validity_to IS NULL)
SELECT id, CAST((year(DATE '2025-01-01') - year(dob) - CASE WHEN 101 < month(dob) * 100 + day(dob) THEN 1 ELSE 0 END) AS INTEGER) AS age, (year(DATE '2025-01-01') - year(dob) - CASE WHEN 101 < month(dob) * 100 + day(dob) THEN 1 ELSE 0 END) >= 18 AS adult FROM cur
