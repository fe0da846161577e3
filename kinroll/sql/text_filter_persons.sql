-- Reference result of the text filter persons job.
SELECT id, other_names FROM insuree WHERE validity_to IS NULL AND contains(upper(other_names), 'SHA')
