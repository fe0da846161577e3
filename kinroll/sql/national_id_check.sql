-- Reference result of the national id check job.
WITH cur AS (SELECT * FROM insuree WHERE validity_to IS NULL)
SELECT id, national_id, CAST(CASE WHEN length(national_id) <> 13 OR NOT regexp_full_match(national_id, '[0-9]+') THEN 5
  WHEN list_reduce(list_transform(string_split(substr(national_id, 1, 12), ''), lambda x, i: (ascii(x) - 48) * [7, 3, 1][((i - 1) % 3) + 1]), lambda a, b: a + b, 0) % 10 <> ascii(substr(national_id, 13, 1)) - 48 THEN 5
  WHEN NOT (starts_with(national_id, '2') OR starts_with(national_id, '09')) THEN 4 ELSE 0 END AS INTEGER) AS error_code
FROM cur WHERE national_id IS NOT NULL
