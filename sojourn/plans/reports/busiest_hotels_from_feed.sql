-- The ten most visited hotels of each month.
SELECT * FROM visit_ranks WHERE rank <= 10
