-- The mean temperature and trend of each extended stay.
SELECT * FROM stay_trends
