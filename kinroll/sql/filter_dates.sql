-- Reference result of the filter dates job.
SELECT id, effective_date FROM coverage WHERE effective_date < DATE '2020-01-01'
