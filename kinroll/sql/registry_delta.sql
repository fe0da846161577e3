WITH before AS (
    SELECT coalesce(legacy_id, id) AS person_id, id AS version_id,
        * EXCLUDE (id, uuid, legacy_id, audit_user_id, validity_from, validity_to)
    FROM insuree WHERE validity_from <= TIMESTAMP '2022-01-01' AND coalesce(validity_to > TIMESTAMP '2022-01-01', true)
    QUALIFY row_number() OVER (PARTITION BY coalesce(legacy_id, id) ORDER BY validity_from DESC, id DESC) = 1
), later AS (
    SELECT coalesce(legacy_id, id) AS person_id, id AS version_id,
        * EXCLUDE (id, uuid, legacy_id, audit_user_id, validity_from, validity_to)
    FROM insuree WHERE validity_from <= TIMESTAMP '2024-01-01' AND coalesce(validity_to > TIMESTAMP '2024-01-01', true)
    QUALIFY row_number() OVER (PARTITION BY coalesce(legacy_id, id) ORDER BY validity_from DESC, id DESC) = 1
), differing AS (SELECT * EXCLUDE (version_id) FROM later EXCEPT SELECT * EXCLUDE (version_id) FROM before)
SELECT person_id, CASE WHEN person_id IN (SELECT person_id FROM before) THEN 'changed' ELSE 'added' END AS change,
    version_id
FROM later WHERE person_id IN (SELECT person_id FROM differing)
UNION ALL
SELECT person_id, 'removed', NULL FROM before WHERE person_id NOT IN (SELECT person_id FROM later)
