-- Reference result of the field limits audit: one branch for each field.
SELECT table_name, id, field, CAST(length(value) AS INTEGER) AS length, max_length FROM (
  SELECT 'insuree' AS table_name, id, unnest([
    {'field': 'chf_id', 'value': chf_id, 'max_length': 12}, {'field': 'last_name', 'value': last_name, 'max_length': 100},
    {'field': 'other_names', 'value': other_names, 'max_length': 100}, {'field': 'gender', 'value': gender, 'max_length': 1},
    {'field': 'marital', 'value': marital, 'max_length': 1}, {'field': 'passport', 'value': passport, 'max_length': 25},
    {'field': 'phone', 'value': phone, 'max_length': 50}, {'field': 'email', 'value': email, 'max_length': 100},
    {'field': 'current_address', 'value': current_address, 'max_length': 200},
    {'field': 'geolocation', 'value': geolocation, 'max_length': 250},
    {'field': 'type_of_id', 'value': type_of_id, 'max_length': 1}], recursive := true)
  FROM insuree WHERE validity_to IS NULL
  UNION ALL
  SELECT 'household', id, unnest([
    {'field': 'family_type', 'value': family_type, 'max_length': 1}, {'field': 'address', 'value': address, 'max_length': 200},
    {'field': 'ethnicity', 'value': ethnicity, 'max_length': 1},
    {'field': 'confirmation_no', 'value': confirmation_no, 'max_length': 12},
    {'field': 'confirmation_type', 'value': confirmation_type, 'max_length': 3}], recursive := true)
  FROM household WHERE validity_to IS NULL)
WHERE length(value) > max_length
