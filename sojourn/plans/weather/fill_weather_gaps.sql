-- Observed days, and the days of gaps of up to a week on a straight line.
SELECT *, 'observed' AS origin FROM hotel_days
UNION ALL
SELECT hotel_id, weather_day + step::INTEGER, (before * (span - step) + after * step) / span,
    'interpolated'
FROM (
    SELECT a.hotel_id, a.weather_day, a.temperature AS before, b.temperature AS after,
        b.weather_day - a.weather_day AS span, unnest(range(1, span)) AS step
    FROM hotel_days a ASOF JOIN hotel_days b
        ON a.hotel_id = b.hotel_id AND a.weather_day < b.weather_day
    WHERE span <= 8)
