WITH months AS (
    SELECT unnest(generate_series(DATE '2016-01-01', DATE '2024-12-01', INTERVAL 1 MONTH))::DATE AS month
),
registered AS (
    SELECT DISTINCT coalesce(legacy_id, id) AS person, month
    FROM insuree JOIN months ON validity_from::DATE <= last_day(month)
        AND (validity_to IS NULL OR validity_to::DATE > last_day(month))
),
insured AS (
    SELECT DISTINCT person_id AS person, month
    FROM coverage JOIN months ON validity_from::DATE <= last_day(month)
        AND (validity_to IS NULL OR validity_to::DATE > last_day(month))
        AND effective_date <= last_day(month) AND (expiry_date IS NULL OR expiry_date >= last_day(month))
),
villages AS (
    SELECT i.id AS person, coalesce(nullif(i.current_village_id, 0), h.location_id) AS village
    FROM insuree i LEFT JOIN household h ON h.id = i.family_id
),
places AS (
    SELECT v.person, unnest([v.village, w.id, d.id, r.id]) AS area_id
    FROM villages v LEFT JOIN area a ON a.id = v.village AND a.legacy_id IS NULL
        LEFT JOIN area w ON w.id = a.parent_id AND w.legacy_id IS NULL
        LEFT JOIN area d ON d.id = w.parent_id AND d.legacy_id IS NULL
        LEFT JOIN area r ON r.id = d.parent_id AND r.legacy_id IS NULL
),
counted AS (
    SELECT area_id, person FROM places WHERE area_id IS NOT NULL
    UNION ALL SELECT NULL, person FROM (SELECT DISTINCT person FROM registered)
)
SELECT area_id, month, count(*) AS registered, count(i.person) AS insured, count(i.person) / count(*) AS share
FROM counted JOIN registered USING (person) LEFT JOIN insured i USING (person, month)
GROUP BY area_id, month
