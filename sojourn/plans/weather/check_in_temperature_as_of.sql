-- The latest temperature of the week up to each check-in.
SELECT booking_id, s.hotel_id, check_in, max(d.weather_day) AS weather_day,
    arg_max(temperature, d.weather_day) AS temperature
FROM valid_stays s LEFT JOIN hotel_days d
    ON s.hotel_id = d.hotel_id AND d.weather_day BETWEEN check_in - 7 AND check_in
GROUP BY ALL
