-- The days between each observed day and the next.
SELECT a.hotel_id, a.weather_day + 1 AS gap_start, b.weather_day - 1 AS gap_end,
    (b.weather_day - a.weather_day - 1)::INTEGER AS missing_days
FROM hotel_days a ASOF JOIN hotel_days b
    ON a.hotel_id = b.hotel_id AND a.weather_day < b.weather_day
WHERE missing_days > 0
