SELECT h.id, h.location_id, a.name AS location_name
FROM household h JOIN area a ON a.id = h.location_id
WHERE h.validity_to IS NULL AND contains(upper(a.name), 'KA') AND starts_with(upper(a.code), 'V00')
