-- Reference result of the remove from family job.
WITH cur AS (SELECT * FROM insuree WHERE validity_to IS NULL), r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY seq) AS _rn FROM change_request WHERE kind = 'remove_persons') WHERE _rn = 1),
items AS (SELECT request_id, seq, unnest(target_uuids) AS uuid, generate_subscripts(target_uuids, 1) AS pos FROM r),
heads AS (SELECT DISTINCT head_person_id AS hid FROM household WHERE validity_to IS NULL AND head_person_id IS NOT NULL),
j AS (SELECT i.*, c.id AS pid, c.family_id, c.id IN (SELECT hid FROM heads) AS is_head FROM items i LEFT JOIN cur c ON lower(c.uuid) = lower(i.uuid)),
firsts AS (SELECT pid, min(seq * 100000 + pos) AS k FROM j WHERE pid IS NOT NULL AND family_id IS NOT NULL AND NOT is_head GROUP BY pid)
SELECT DISTINCT ON (request_id, uuid) j.request_id, j.uuid, j.pid AS person_id,
  CASE WHEN j.pid IS NULL THEN 'unknown' WHEN j.family_id IS NULL THEN 'no_family' WHEN j.is_head THEN 'is_head'
       WHEN j.seq * 100000 + j.pos = f.k THEN 'removed' ELSE 'no_family' END AS outcome
FROM j LEFT JOIN firsts f ON f.pid = j.pid ORDER BY request_id, uuid, seq, pos
