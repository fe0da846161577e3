-- Reference result of the version overlaps job.
WITH r AS (SELECT id, coalesce(legacy_id, id) AS e, validity_from AS f, coalesce(validity_to, TIMESTAMP '9999-12-31') AS t FROM insuree),
v AS (SELECT e, count(*) AS versions FROM r GROUP BY e),
p AS (SELECT a.e, count(*) AS pairs FROM r a JOIN r b ON a.e = b.e AND a.id < b.id
      WHERE a.f < b.t AND b.f < a.t AND a.f < a.t AND b.f < b.t GROUP BY a.e)
SELECT v.e AS entity_id, v.versions, p.pairs AS overlapping_pairs FROM v JOIN p ON v.e = p.e
