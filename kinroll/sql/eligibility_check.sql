WITH visits AS (SELECT DISTINCT chf_id, photo_date AS visit_date FROM submitted_photo),
held AS (
    SELECT v.chf_id, v.visit_date, count(DISTINCT coalesce(i.legacy_id, i.id)) AS holders,
        min(coalesce(i.legacy_id, i.id)) AS holder
    FROM visits v LEFT JOIN insuree i ON i.chf_id = v.chf_id AND i.chf_id <> '999999999'
        AND i.validity_from::DATE <= v.visit_date AND (i.validity_to IS NULL OR i.validity_to::DATE > v.visit_date)
    GROUP BY ALL
),
covers AS (
    SELECT h.chf_id, h.visit_date, list_sort(list(DISTINCT c.policy_id)) AS policies
    FROM held h JOIN coverage c ON c.person_id = h.holder AND h.holders = 1
        AND c.validity_from::DATE <= h.visit_date AND (c.validity_to IS NULL OR c.validity_to::DATE > h.visit_date)
        AND c.effective_date <= h.visit_date AND (c.expiry_date IS NULL OR c.expiry_date >= h.visit_date)
    GROUP BY ALL
)
SELECT h.chf_id, h.visit_date,
    CASE WHEN holders = 0 THEN 'unknown' WHEN holders > 1 THEN 'ambiguous'
         WHEN policies IS NOT NULL THEN 'covered' ELSE 'not_covered' END AS outcome,
    CASE WHEN holders = 1 THEN holder END AS person_id, coalesce(policies, []) AS policy_ids
FROM held h LEFT JOIN covers c ON c.chf_id = h.chf_id AND c.visit_date = h.visit_date
