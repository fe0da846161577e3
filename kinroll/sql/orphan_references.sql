-- Reference result of the orphan references job.
SELECT 'insuree.family_id' AS reference, count(family_id) AS checked, count(family_id) FILTER (WHERE family_id NOT IN (SELECT id FROM household)) AS missing FROM insuree
UNION ALL
SELECT 'insuree.photo_id' AS reference, count(photo_id) AS checked, count(photo_id) FILTER (WHERE photo_id NOT IN (SELECT id FROM insuree_photo)) AS missing FROM insuree
UNION ALL
SELECT 'household.head_person_id' AS reference, count(head_person_id) AS checked, count(head_person_id) FILTER (WHERE head_person_id NOT IN (SELECT id FROM insuree)) AS missing FROM household
UNION ALL
SELECT 'insuree_photo.person_id' AS reference, count(person_id) AS checked, count(person_id) FILTER (WHERE person_id NOT IN (SELECT id FROM insuree)) AS missing FROM insuree_photo
UNION ALL
SELECT 'coverage.person_id' AS reference, count(person_id) AS checked, count(person_id) FILTER (WHERE person_id NOT IN (SELECT id FROM insuree)) AS missing FROM coverage
UNION ALL
SELECT 'coverage.policy_id' AS reference, count(policy_id) AS checked, count(policy_id) FILTER (WHERE policy_id NOT IN (SELECT id FROM family_policy)) AS missing FROM coverage
UNION ALL
SELECT 'family_policy.family_id' AS reference, count(family_id) AS checked, count(family_id) FILTER (WHERE family_id NOT IN (SELECT id FROM household)) AS missing FROM family_policy
UNION ALL
SELECT 'family_policy.product_id' AS reference, count(product_id) AS checked, count(product_id) FILTER (WHERE product_id NOT IN (SELECT id FROM product_plan)) AS missing FROM family_policy
UNION ALL
SELECT 'family_policy.officer_id' AS reference, count(officer_id) AS checked, count(officer_id) FILTER (WHERE officer_id NOT IN (SELECT id FROM enrollment_officer)) AS missing FROM family_policy
UNION ALL
SELECT 'insuree_photo.officer_id' AS reference, count(officer_id) AS checked, count(officer_id) FILTER (WHERE officer_id NOT IN (SELECT id FROM enrollment_officer)) AS missing FROM insuree_photo
UNION ALL
SELECT 'policy_renewal.person_id' AS reference, count(person_id) AS checked, count(person_id) FILTER (WHERE person_id NOT IN (SELECT id FROM insuree)) AS missing FROM policy_renewal
UNION ALL
SELECT 'household.location_id' AS reference, count(location_id) AS checked, count(location_id) FILTER (WHERE location_id NOT IN (SELECT id FROM area)) AS missing FROM household WHERE location_id <> 0
UNION ALL
SELECT 'insuree.current_village_id' AS reference, count(current_village_id) AS checked, count(current_village_id) FILTER (WHERE current_village_id NOT IN (SELECT id FROM area)) AS missing FROM insuree WHERE current_village_id <> 0
