-- The exact mean and warming of each extended stay with both endpoints.
SELECT s.hotel_id, srch_ci, srch_co, avg(avg_tmpr_c) AS avg_temperature,
    max(avg_tmpr_c) FILTER (weather_day = check_out)
        - max(avg_tmpr_c) FILTER (weather_day = check_in) AS temperature_change,
    max(avg_tmpr_c) FILTER (weather_day = check_in) AS check_in_temperature,
    max(avg_tmpr_c) FILTER (weather_day = check_out) AS check_out_temperature,
    count(DISTINCT weather_day)::INTEGER AS days_covered
FROM long_stays s JOIN readings r
    ON s.hotel_id = r.hotel_id AND weather_day BETWEEN check_in AND check_out
WHERE isfinite(avg_tmpr_c)
GROUP BY ALL
HAVING temperature_change IS NOT NULL
