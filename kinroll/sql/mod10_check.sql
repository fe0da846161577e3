-- Reference result of the mod10 check job.
WITH cur AS (SELECT * FROM insuree WHERE validity_to IS NULL)
SELECT id, chf_id, CAST(CASE WHEN length(chf_id) < 2 OR NOT regexp_full_match(chf_id, '[0-9]+') THEN 5
  WHEN (list_reduce(list_transform(string_split(substr(chf_id, 1, length(chf_id) - 1), ''), lambda x, i: CASE WHEN i % 2 = 1 THEN CASE WHEN (ascii(x) - 48) * 2 > 9 THEN (ascii(x) - 48) * 2 - 9 ELSE (ascii(x) - 48) * 2 END ELSE ascii(x) - 48 END), lambda a, b: a + b, 0) + ascii(substr(chf_id, length(chf_id), 1)) - 48) % 10 <> 0 THEN 4 ELSE 0 END AS INTEGER) AS error_code
FROM cur WHERE chf_id IS NOT NULL
