-- Reference result of the ordered page job.
WITH cur AS (SELECT * FROM insuree WHERE validity_to IS NULL), n AS (SELECT count(*) AS total FROM cur),
o AS (SELECT id, last_name, dob, row_number() OVER (ORDER BY last_name ASC NULLS LAST, dob DESC NULLS LAST, id ASC) AS position FROM cur)
SELECT CAST(position AS BIGINT) AS position, id, last_name, dob, (SELECT total FROM n) > 150 AS has_next, true AS has_previous
FROM o WHERE position BETWEEN 101 AND 150
