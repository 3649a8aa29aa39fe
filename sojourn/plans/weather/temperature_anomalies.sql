-- Days at least eight degrees from the mean of the thirty days before.
SELECT a.hotel_id, a.weather_day, a.temperature, avg(b.temperature) AS baseline,
    count(*)::INTEGER AS baseline_days
FROM hotel_days a JOIN hotel_days b
    ON a.hotel_id = b.hotel_id AND a.weather_day - b.weather_day BETWEEN 1 AND 30
GROUP BY a.hotel_id, a.weather_day, a.temperature
HAVING baseline_days >= 10 AND abs(a.temperature - baseline) >= 8
