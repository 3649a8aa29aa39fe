-- Every valid stay with its hotel, its week of arrival and its mean temperature.
SELECT booking_id, s.hotel_id AS hotel_key, s.hotel_id, h.hotel_id IS NOT NULL AS registered,
    h.name AS hotel_name, h.country, check_in, date_trunc('week', check_in)::DATE AS check_in_week,
    nights, avg(avg_tmpr_c) FILTER (isfinite(avg_tmpr_c)) AS avg_temperature
FROM valid_stays s
LEFT JOIN hotels h ON s.hotel_id = h.hotel_id
LEFT JOIN readings r ON s.hotel_id = r.hotel_id AND weather_day BETWEEN check_in AND check_out
GROUP BY ALL
