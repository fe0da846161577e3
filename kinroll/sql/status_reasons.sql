-- Reference result of the status reasons job.
SELECT id, code, label, status_type FROM status_reason WHERE contains(upper(label), 'DEATH')
