-- The monthly extremes of the corrected readings.
SELECT id, name, address, year(loose_date)::INTEGER AS year, month(loose_date)::INTEGER AS month,
    max(avg_tmpr_c) AS max_temp, min(avg_tmpr_c) AS min_temp
FROM corrected_weather LEFT JOIN dates ON wthr_date = text GROUP BY ALL
