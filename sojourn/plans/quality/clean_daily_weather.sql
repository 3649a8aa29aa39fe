-- One plausible temperature per hotel and day.
SELECT hotel_id, weather_day, max(avg_tmpr_c) AS temperature, count(*) AS readings,
    count(DISTINCT avg_tmpr_c) > 1 AS conflicting
FROM readings WHERE isfinite(avg_tmpr_c) AND avg_tmpr_c BETWEEN -90 AND 60 GROUP BY ALL
