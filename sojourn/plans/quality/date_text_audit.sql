-- Each date text under the three date rules.
SELECT column_name, date_text, count(*) AS row_count, is_blank, strict_date, loose_date,
    strftime(month_start, '%Y-%m') AS visit_month
FROM (
    SELECT 'srch_ci' AS column_name, srch_ci AS date_text FROM bookings
    UNION ALL SELECT 'srch_co', srch_co FROM bookings
    UNION ALL SELECT 'wthr_date', wthr_date FROM hotel_weather)
JOIN dates ON date_text IS NOT DISTINCT FROM text
GROUP BY ALL
