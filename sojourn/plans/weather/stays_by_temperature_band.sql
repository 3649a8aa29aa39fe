-- Stays per five-degree band of their mean temperature.
SELECT floor(round(mean, 10) / 5) * 5 AS band_from, count(*) AS stays,
    count(*) FILTER (nights > 7) AS extended_stays, avg(nights) AS mean_nights
FROM (
    SELECT booking_id, nights, avg(temperature) AS mean
    FROM valid_stays s LEFT JOIN hotel_days d
        ON s.hotel_id = d.hotel_id AND weather_day BETWEEN check_in AND check_out
    GROUP BY ALL)
GROUP BY ALL
