-- Reference result of the person history timeline job: every version of every
-- person, numbered in order, with the columns that differ from the previous version.
SELECT coalesce(legacy_id, id) AS entity_id, id, row_number() OVER w AS version,
  validity_from, validity_to, legacy_id IS NOT NULL AS is_history,
  CASE WHEN row_number() OVER w = 1 THEN []::VARCHAR[] ELSE list_filter([
    CASE WHEN lag(family_id) OVER w IS NOT DISTINCT FROM family_id THEN NULL ELSE 'family_id' END,
    CASE WHEN lag(chf_id) OVER w IS NOT DISTINCT FROM chf_id THEN NULL ELSE 'chf_id' END,
    CASE WHEN lag(last_name) OVER w IS NOT DISTINCT FROM last_name THEN NULL ELSE 'last_name' END,
    CASE WHEN lag(other_names) OVER w IS NOT DISTINCT FROM other_names THEN NULL ELSE 'other_names' END,
    CASE WHEN lag(gender) OVER w IS NOT DISTINCT FROM gender THEN NULL ELSE 'gender' END,
    CASE WHEN lag(dob) OVER w IS NOT DISTINCT FROM dob THEN NULL ELSE 'dob' END,
    CASE WHEN lag(head) OVER w IS NOT DISTINCT FROM head THEN NULL ELSE 'head' END,
    CASE WHEN lag(marital) OVER w IS NOT DISTINCT FROM marital THEN NULL ELSE 'marital' END,
    CASE WHEN lag(passport) OVER w IS NOT DISTINCT FROM passport THEN NULL ELSE 'passport' END,
    CASE WHEN lag(national_id) OVER w IS NOT DISTINCT FROM national_id THEN NULL ELSE 'national_id' END,
    CASE WHEN lag(phone) OVER w IS NOT DISTINCT FROM phone THEN NULL ELSE 'phone' END,
    CASE WHEN lag(email) OVER w IS NOT DISTINCT FROM email THEN NULL ELSE 'email' END,
    CASE WHEN lag(current_address) OVER w IS NOT DISTINCT FROM current_address THEN NULL ELSE 'current_address' END,
    CASE WHEN lag(geolocation) OVER w IS NOT DISTINCT FROM geolocation THEN NULL ELSE 'geolocation' END,
    CASE WHEN lag(current_village_id) OVER w IS NOT DISTINCT FROM current_village_id THEN NULL ELSE 'current_village_id' END,
    CASE WHEN lag(photo_id) OVER w IS NOT DISTINCT FROM photo_id THEN NULL ELSE 'photo_id' END,
    CASE WHEN lag(photo_date) OVER w IS NOT DISTINCT FROM photo_date THEN NULL ELSE 'photo_date' END,
    CASE WHEN lag(card_issued) OVER w IS NOT DISTINCT FROM card_issued THEN NULL ELSE 'card_issued' END,
    CASE WHEN lag(relationship_id) OVER w IS NOT DISTINCT FROM relationship_id THEN NULL ELSE 'relationship_id' END,
    CASE WHEN lag(profession_id) OVER w IS NOT DISTINCT FROM profession_id THEN NULL ELSE 'profession_id' END,
    CASE WHEN lag(education_id) OVER w IS NOT DISTINCT FROM education_id THEN NULL ELSE 'education_id' END,
    CASE WHEN lag(type_of_id) OVER w IS NOT DISTINCT FROM type_of_id THEN NULL ELSE 'type_of_id' END,
    CASE WHEN lag(health_facility_id) OVER w IS NOT DISTINCT FROM health_facility_id THEN NULL ELSE 'health_facility_id' END,
    CASE WHEN lag(offline) OVER w IS NOT DISTINCT FROM offline THEN NULL ELSE 'offline' END,
    CASE WHEN lag(status) OVER w IS NOT DISTINCT FROM status THEN NULL ELSE 'status' END,
    CASE WHEN lag(status_date) OVER w IS NOT DISTINCT FROM status_date THEN NULL ELSE 'status_date' END,
    CASE WHEN lag(status_reason_id) OVER w IS NOT DISTINCT FROM status_reason_id THEN NULL ELSE 'status_reason_id' END,
    CASE WHEN lag(json_ext) OVER w IS NOT DISTINCT FROM json_ext THEN NULL ELSE 'json_ext' END
  ], lambda x: x IS NOT NULL) END AS changed
FROM insuree
WINDOW w AS (PARTITION BY coalesce(legacy_id, id) ORDER BY validity_from, legacy_id IS NULL, id)
