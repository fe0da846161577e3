-- Reference result of the searches with the offline hook keeping online rows.
SELECT 'persons' AS search, id FROM insuree
WHERE validity_to IS NULL AND (chf_id IS NULL OR chf_id <> '999999999') AND NOT coalesce(offline, false)
UNION ALL
SELECT 'families' AS search, id FROM household h
WHERE validity_to IS NULL AND NOT coalesce(is_offline, false)
  AND NOT EXISTS (SELECT 1 FROM insuree i WHERE i.family_id = h.id AND i.chf_id = '999999999')
UNION ALL
SELECT 'coverage' AS search, id FROM coverage WHERE NOT coalesce(offline, false)
