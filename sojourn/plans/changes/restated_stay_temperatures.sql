-- The extended stays whose mean differs before and after the corrections.
WITH both_sides AS (
    SELECT hotel_id, strict_date AS weather_day, avg_tmpr_c, corrected
    FROM (
        SELECT id, wthr_date, avg_tmpr_c, false AS corrected FROM hotel_weather
        UNION ALL SELECT id, wthr_date, avg_tmpr_c, true FROM corrected_weather)
    JOIN hotel_numbers USING (id) JOIN dates ON wthr_date = text
    WHERE isfinite(avg_tmpr_c)
),
means AS (
    SELECT s.hotel_id, srch_ci, srch_co, avg(avg_tmpr_c) FILTER (NOT corrected) AS old_mean,
        avg(avg_tmpr_c) FILTER (corrected) AS new_mean
    FROM long_stays s JOIN both_sides r
        ON s.hotel_id = r.hotel_id AND weather_day BETWEEN check_in AND check_out
    GROUP BY ALL
)
SELECT *, CASE WHEN old_mean IS NULL THEN 'gained' WHEN new_mean IS NULL THEN 'lost'
    ELSE 'revised' END AS change_kind
FROM means WHERE coalesce(abs(new_mean - old_mean) > 1e-9, true)
