WITH versions AS (
    SELECT 'area' AS table_name, coalesce(legacy_id, id) AS entity_id, id, validity_from AS f, validity_to AS t FROM area
    UNION ALL SELECT 'enrollment_officer', coalesce(legacy_id, id), id, validity_from, validity_to FROM enrollment_officer
    UNION ALL SELECT 'household', coalesce(legacy_id, id), id, validity_from, validity_to FROM household
    UNION ALL SELECT 'insuree', coalesce(legacy_id, id), id, validity_from, validity_to FROM insuree
    UNION ALL SELECT 'insuree_photo', coalesce(legacy_id, id), id, validity_from, validity_to FROM insuree_photo
    UNION ALL SELECT 'family_policy', coalesce(legacy_id, id), id, validity_from, validity_to FROM family_policy
),
claims AS (SELECT * FROM versions WHERE t IS NULL OR t > f),
instants AS (
    SELECT table_name, entity_id, f AS instant FROM claims
    UNION SELECT table_name, entity_id, t FROM claims WHERE t IS NOT NULL
),
winners AS (
    SELECT i.table_name, i.entity_id, i.instant, arg_max(c.id, (c.f, c.id)) AS winner
    FROM instants i LEFT JOIN claims c ON c.table_name = i.table_name AND c.entity_id = i.entity_id
        AND c.f <= i.instant AND (c.t IS NULL OR c.t > i.instant)
    GROUP BY ALL
),
turns AS (
    SELECT * FROM winners
    QUALIFY winner IS DISTINCT FROM lag(winner) OVER (PARTITION BY table_name, entity_id ORDER BY instant)
)
SELECT table_name, entity_id, winner AS version_id, instant AS valid_from,
    lead(instant) OVER (PARTITION BY table_name, entity_id ORDER BY instant) AS valid_to
FROM turns QUALIFY winner IS NOT NULL
