-- Each month's ten hotels with the widest range.
SELECT weather_month,
    row_number() OVER (
        PARTITION BY weather_month ORDER BY max_diff DESC, hotel_id)::INTEGER AS rank,
    hotel_id, max_diff, max_temp, min_temp
FROM (
    SELECT wthr_date[1:7] AS weather_month, hotel_id, max(avg_tmpr_c) AS max_temp,
        min(avg_tmpr_c) AS min_temp, max(avg_tmpr_c) - min(avg_tmpr_c) AS max_diff
    FROM readings WHERE isfinite(avg_tmpr_c) GROUP BY ALL)
QUALIFY rank <= 10
