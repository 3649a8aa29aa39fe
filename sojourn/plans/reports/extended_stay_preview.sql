-- The first twenty rows of the trend table.
SELECT * FROM stay_trends ORDER BY hotel_id, srch_ci, srch_co LIMIT 20
