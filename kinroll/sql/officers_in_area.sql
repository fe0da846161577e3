-- Reference result of the officers in area job.
WITH lv AS (SELECT * FROM area WHERE legacy_id IS NULL)
SELECT o.id, o.code FROM enrollment_officer o LEFT JOIN lv l ON l.id = o.location_id
WHERE o.validity_to IS NULL AND ((l.type = 'D' AND (o.location_id = 1 OR l.parent_id = 1)) OR (l.type = 'R' AND o.location_id = 1))
