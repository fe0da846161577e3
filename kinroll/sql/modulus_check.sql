-- Reference result of the modulus check job.
WITH cur AS (SELECT * FROM insuree WHERE validity_to IS NULL)
SELECT id, chf_id, CAST(CASE WHEN length(chf_id) < 2 OR NOT regexp_full_match(chf_id, '[0-9]+') THEN 5
  WHEN list_reduce(list_transform(string_split(substr(chf_id, 1, length(chf_id) - 1), ''), lambda x: ascii(x) - 48), lambda acc, d: (acc * 10 + d) % 7, 0) <> ascii(substr(chf_id, length(chf_id), 1)) - 48 THEN 4 ELSE 0 END AS INTEGER) AS error_code
FROM cur WHERE chf_id IS NOT NULL
