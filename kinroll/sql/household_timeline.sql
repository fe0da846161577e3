-- Reference result of the household history timeline job: every version of every
-- household, numbered in order, with the columns that differ from the previous version.
SELECT coalesce(legacy_id, id) AS entity_id, id, row_number() OVER w AS version,
  validity_from, validity_to, legacy_id IS NOT NULL AS is_history,
  CASE WHEN row_number() OVER w = 1 THEN []::VARCHAR[] ELSE list_filter([
    CASE WHEN lag(head_person_id) OVER w IS NOT DISTINCT FROM head_person_id THEN NULL ELSE 'head_person_id' END,
    CASE WHEN lag(location_id) OVER w IS NOT DISTINCT FROM location_id THEN NULL ELSE 'location_id' END,
    CASE WHEN lag(poverty) OVER w IS NOT DISTINCT FROM poverty THEN NULL ELSE 'poverty' END,
    CASE WHEN lag(family_type) OVER w IS NOT DISTINCT FROM family_type THEN NULL ELSE 'family_type' END,
    CASE WHEN lag(address) OVER w IS NOT DISTINCT FROM address THEN NULL ELSE 'address' END,
    CASE WHEN lag(is_offline) OVER w IS NOT DISTINCT FROM is_offline THEN NULL ELSE 'is_offline' END,
    CASE WHEN lag(ethnicity) OVER w IS NOT DISTINCT FROM ethnicity THEN NULL ELSE 'ethnicity' END,
    CASE WHEN lag(confirmation_no) OVER w IS NOT DISTINCT FROM confirmation_no THEN NULL ELSE 'confirmation_no' END,
    CASE WHEN lag(confirmation_type) OVER w IS NOT DISTINCT FROM confirmation_type THEN NULL ELSE 'confirmation_type' END,
    CASE WHEN lag(json_ext) OVER w IS NOT DISTINCT FROM json_ext THEN NULL ELSE 'json_ext' END
  ], lambda x: x IS NOT NULL) END AS changed
FROM household
WINDOW w AS (PARTITION BY coalesce(legacy_id, id) ORDER BY validity_from, legacy_id IS NULL, id)
