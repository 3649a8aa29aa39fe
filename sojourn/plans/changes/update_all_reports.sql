-- The three analyses, built whole before and after the amendments, and compared by key.
WITH booked AS (
    SELECT side, hotel_id, srch_ci, srch_co, i.strict_date AS check_in, o.strict_date AS check_out,
        generate_series(i.month_start, o.month_start, INTERVAL 1 MONTH) AS months
    FROM (
        SELECT 'old' AS side, booking_id, hotel_id, srch_ci, srch_co FROM bookings
        UNION SELECT 'new', booking_id, hotel_id, srch_ci, srch_co FROM live_bookings)
    JOIN dates i ON srch_ci = i.text JOIN dates o ON srch_co = o.text
),
measured AS (
    SELECT w.*, hotel_id, strict_date AS day, strftime(loose_date, '%Y-%m') AS period
    FROM (
        SELECT 'old' AS side, id, name, address, avg_tmpr_c, wthr_date FROM hotel_weather
        UNION ALL SELECT 'new', id, name, address, avg_tmpr_c, wthr_date FROM corrected_weather) w
    LEFT JOIN hotel_numbers USING (id) LEFT JOIN dates ON wthr_date = text
),
extremes AS (
    SELECT side, period, (id, name, address) AS key, (max(avg_tmpr_c), min(avg_tmpr_c)) AS value
    FROM measured GROUP BY side, period, id, name, address
),
ranks AS (
    SELECT side, strftime(month, '%Y-%m') AS period, hotel_id AS key, (count(*), row_number() OVER (
        PARTITION BY side, month ORDER BY count(*) DESC, hotel_id NULLS FIRST)) AS value
    FROM (SELECT side, hotel_id, unnest(months) AS month FROM booked) GROUP BY side, month, hotel_id
),
trends AS (
    SELECT side, srch_ci[1:7] AS period, (hotel_id, srch_ci, srch_co) AS key,
        (try_cast(mean::VARCHAR AS DECIMAL(3, 2)), first_day, last_day) AS value
    FROM (
        SELECT s.side, s.hotel_id, srch_ci, srch_co, round(avg(avg_tmpr_c), 10) AS mean,
            max(avg_tmpr_c) FILTER (day = check_in) AS first_day,
            max(avg_tmpr_c) FILTER (day = check_out) AS last_day
        FROM (SELECT DISTINCT * EXCLUDE (months) FROM booked WHERE check_out - check_in > 7) s
        JOIN measured r
            ON s.side = r.side AND s.hotel_id = r.hotel_id AND day BETWEEN check_in AND check_out
        GROUP BY ALL)
    WHERE abs(mean) < 9.995 AND first_day - last_day IS NOT NULL
),
compared (table_name, period, sides, versions) AS (
    SELECT 'hotel_weather_temp', period, string_agg(side), count(DISTINCT value)
    FROM extremes GROUP BY period, key
    UNION ALL SELECT 'hotel_months_count', period, string_agg(side), count(DISTINCT value)
    FROM ranks GROUP BY period, key
    UNION ALL SELECT 'hotel_weather_and_trend', period, string_agg(side), count(DISTINCT value)
    FROM trends GROUP BY period, key
)
SELECT table_name, period, count(*) FILTER (sides = 'new') AS added,
    count(*) FILTER (sides = 'old') AS removed, count(*) FILTER (versions = 2) AS revised,
    count(*) - added - removed - revised AS unchanged
FROM compared GROUP BY table_name, period
