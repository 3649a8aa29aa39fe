-- Every hotel's visits and rank per month.
SELECT * FROM visit_ranks
