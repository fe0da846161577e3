-- Reference result of the location subtree job.
WITH RECURSIVE nodes AS (SELECT id, type, parent_id FROM area WHERE legacy_id IS NULL AND validity_to IS NULL),
t AS (SELECT id, type, parent_id FROM nodes WHERE id = 102
      UNION SELECT n.id, n.type, n.parent_id FROM nodes n JOIN t ON n.parent_id = t.id)
SELECT DISTINCT id, type, parent_id FROM t
