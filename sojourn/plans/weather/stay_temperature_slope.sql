-- The least-squares slope of the temperature over each extended stay.
SELECT s.hotel_id, srch_ci, srch_co, count(*)::INTEGER AS days_covered,
    regr_slope(temperature, weather_day - check_in) AS slope
FROM long_stays s JOIN hotel_days d
    ON s.hotel_id = d.hotel_id AND weather_day BETWEEN check_in AND check_out
GROUP BY ALL HAVING count(*) >= 2
