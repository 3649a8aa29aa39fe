-- Terms that the plain SQL statements of the jobs share. Unused ones cost nothing.
WITH
date_texts AS (
    SELECT srch_ci AS text FROM bookings
    UNION SELECT srch_co FROM bookings
    UNION SELECT srch_ci FROM booking_changes
    UNION SELECT srch_co FROM booking_changes
    UNION SELECT wthr_date FROM hotel_weather
    UNION SELECT wthr_date FROM weather_corrections
),
date_parts AS (
    SELECT text, trim(text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS trimmed,
        regexp_extract(
            trimmed, '(?s)^(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[ T].*)?)?)?$', ['y', 'm', 'd']) AS part
    FROM date_texts
),
-- Every date text under the loose rule, the strict rule and the rule for visited months.
dates AS (
    SELECT text, coalesce(trimmed = '', true) AS is_blank,
        CASE WHEN part.y > '0000' THEN try_cast(concat_ws(
            '-', part.y, coalesce(nullif(part.m, ''), '1'), coalesce(nullif(part.d, ''), '1')
        ) AS DATE) END AS loose_date,
        CASE WHEN text = loose_date::VARCHAR THEN loose_date END AS strict_date,
        CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d') AND text >= '0001'
            AND text[9:10] BETWEEN '01' AND '31'
            THEN try_cast(text[1:7] || '-01' AS DATE) END AS month_start
    FROM date_parts
),
hotel_numbers AS (
    SELECT id, try_cast(
        regexp_extract(id, '^[\s\v]*([+-]?\d+)(\.\d*)?[\s\v]*$', 1) AS BIGINT) AS hotel_id
    FROM (SELECT id FROM hotel_weather UNION SELECT id FROM weather_corrections)
),
match_keys AS (
    SELECT text,
        nullif(trim(regexp_replace(lower(nfc_normalize(text)), '[\s\v]+', ' ', 'g'), ' '), '')
            AS key
    FROM (
        SELECT unnest([name, address]) AS text FROM hotel_weather
        UNION SELECT unnest([name, address]) FROM hotels)
),

dated_bookings AS (
    SELECT b.*, i.strict_date AS check_in, o.strict_date AS check_out,
        (check_out - check_in)::INTEGER AS nights
    FROM bookings b JOIN dates i ON srch_ci = i.text JOIN dates o ON srch_co = o.text
    WHERE hotel_id IS NOT NULL
),
valid_stays AS (SELECT DISTINCT * FROM dated_bookings WHERE nights > 0),
long_stays AS (
    SELECT DISTINCT hotel_id, srch_ci, srch_co, check_in, check_out
    FROM dated_bookings WHERE nights > 7
),
visits AS (
    SELECT b.*, unnest(generate_series(i.month_start, o.month_start, INTERVAL 1 MONTH)) AS month
    FROM bookings b JOIN dates i ON srch_ci = i.text JOIN dates o ON srch_co = o.text
),
visit_counts AS (
    SELECT hotel_id, month, strftime(month, '%Y-%m') AS month_visited, count(*) AS visit_count
    FROM visits GROUP BY ALL
),
visit_ranks AS (
    SELECT hotel_id, month_visited, visit_count, row_number() OVER (
        PARTITION BY month ORDER BY visit_count DESC, hotel_id NULLS FIRST)::INTEGER AS rank
    FROM visit_counts
),
known_hotel_ranks AS (
    SELECT *, row_number() OVER (
        PARTITION BY month ORDER BY visit_count DESC, hotel_id)::INTEGER AS rank
    FROM visit_counts WHERE hotel_id IS NOT NULL
),

readings AS (
    SELECT hotel_id, strict_date AS weather_day, wthr_date, avg_tmpr_c
    FROM hotel_weather JOIN hotel_numbers USING (id) JOIN dates ON wthr_date = text
    WHERE hotel_id IS NOT NULL AND strict_date IS NOT NULL
),
hotel_days AS (
    SELECT hotel_id, weather_day, max(avg_tmpr_c) AS temperature
    FROM readings WHERE isfinite(avg_tmpr_c) GROUP BY ALL
),
listing_months AS (
    SELECT id, name, address,
        year(loose_date)::INTEGER AS year, month(loose_date)::INTEGER AS month,
        max(avg_tmpr_c) AS max_temp, min(avg_tmpr_c) AS min_temp,
        abs(max(avg_tmpr_c) - min(avg_tmpr_c)) AS max_diff, count(*) AS readings
    FROM hotel_weather LEFT JOIN dates ON wthr_date = text GROUP BY ALL
),
long_stay_weather AS (
    SELECT s.hotel_id, srch_ci, srch_co, avg(avg_tmpr_c) AS mean,
        max(avg_tmpr_c) FILTER (weather_day = check_in) AS check_in_temperature,
        max(avg_tmpr_c) FILTER (weather_day = check_out) AS check_out_temperature
    FROM long_stays s LEFT JOIN readings r
        ON s.hotel_id = r.hotel_id AND weather_day BETWEEN check_in AND check_out
    GROUP BY ALL
),
-- A double becomes a decimal by way of its text, so that 1.005 gives 1.01.
stay_trends AS (
    SELECT hotel_id, srch_ci, srch_co,
        try_cast(round(mean, 10)::VARCHAR AS DECIMAL(3, 2)) AS avg_temperature,
        try_cast((check_in_temperature - check_out_temperature)::VARCHAR AS DECIMAL(3, 2))
            AS weather_trend,
        check_in_temperature, check_out_temperature
    FROM long_stay_weather
    WHERE abs(round(mean, 10)) < 9.995 AND check_in_temperature - check_out_temperature IS NOT NULL
),

deciding_changes AS (
    SELECT * FROM booking_changes
    QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY changed_at DESC, change_id DESC) = 1
),
live_bookings AS (
    SELECT booking_id, hotel_id, srch_ci, srch_co, change_id AS last_change_id
    FROM deciding_changes WHERE op <> 'cancel'
    UNION
    SELECT booking_id, hotel_id, srch_ci, srch_co, NULL
    FROM bookings ANTI JOIN booking_changes USING (booking_id)
),
deciding_corrections AS (
    SELECT * FROM weather_corrections WHERE id IS NOT NULL AND wthr_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, wthr_date ORDER BY issued_at DESC, correction_id DESC) = 1
),
corrected_weather AS (
    SELECT id, name, address, avg_tmpr_c, wthr_date, correction_id
    FROM deciding_corrections WHERE avg_tmpr_c IS NOT NULL
    UNION ALL
    SELECT id, name, address, avg_tmpr_c, wthr_date, NULL
    FROM hotel_weather ANTI JOIN deciding_corrections USING (id, wthr_date)
),

located_hotels AS (
    SELECT hotel_id, radians(latitude) AS north, radians(longitude) AS east FROM hotels
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
),
hotel_distances AS (
    SELECT a.hotel_id, b.hotel_id AS other_id, 2 * 6371 * asin(least(1, sqrt(
        sin((a.north - b.north) / 2) ** 2
        + cos(a.north) * cos(b.north) * sin((a.east - b.east) / 2) ** 2))) AS km
    FROM located_hotels a JOIN located_hotels b ON b.north BETWEEN a.north - 0.01 AND a.north + 0.01
),
-- The nearest hotel with weather within 25 km of each hotel without.
stand_ins AS (
    SELECT hotel_id, other_id AS source_hotel_id, km AS distance_km
    FROM hotels ANTI JOIN hotel_days USING (hotel_id)
    LEFT JOIN (
        SELECT * FROM hotel_distances
        WHERE km <= 25 AND other_id IN (SELECT hotel_id FROM hotel_days)
        QUALIFY row_number() OVER (PARTITION BY hotel_id ORDER BY round(km, 9), other_id) = 1
    ) USING (hotel_id)
),
-- All ids that each id reaches through shared names and addresses.
relisted_groups AS (
    WITH RECURSIVE listings AS (
        SELECT DISTINCT hotel_id, n.key AS name_key, a.key AS address_key
        FROM hotel_weather JOIN hotel_numbers USING (id)
        LEFT JOIN match_keys n ON name = n.text
        LEFT JOIN match_keys a ON address = a.text
        WHERE hotel_id IS NOT NULL
    ),
    reached AS (
        SELECT DISTINCT hotel_id, hotel_id AS other_id FROM listings
        UNION
        SELECT r.hotel_id, b.hotel_id
        FROM reached r
        JOIN listings a ON a.hotel_id = r.other_id
        JOIN listings b ON a.name_key = b.name_key AND a.address_key = b.address_key
    )
    SELECT hotel_id, min(other_id) AS canonical_id, count(*) AS group_size FROM reached GROUP BY ALL
),
-- Least squares in two steps: take the cosine out of both other series, then fit the sine.
seasonal_curves AS (
    WITH series AS (
        SELECT hotel_id, temperature AS t,
            2 * pi() * (weather_day - DATE '1970-01-01') / 365.25 AS x,
            cos(x) AS c, sin(x) AS s
        FROM hotel_days
        QUALIFY count(DISTINCT month(weather_day)) OVER (PARTITION BY hotel_id) >= 9
    ),
    apart AS (
        SELECT *, s - c * regr_slope(s, c) OVER (PARTITION BY hotel_id) AS s_alone FROM series
    ),
    with_sine AS (
        SELECT *, regr_slope(t, s_alone) OVER (PARTITION BY hotel_id) AS sin_weight FROM apart
    ),
    fitted AS (
        SELECT *, regr_slope(t - sin_weight * s, c) OVER (PARTITION BY hotel_id) AS cos_weight,
            regr_intercept(t - sin_weight * s, c) OVER (PARTITION BY hotel_id) AS base_level
        FROM with_sine
    )
    SELECT hotel_id, count(*) AS day_count, avg(f.base_level) AS base_level,
        avg(f.cos_weight) AS cos_weight, avg(f.sin_weight) AS sin_weight,
        sqrt(avg((t - f.base_level - f.cos_weight * c - f.sin_weight * s) ** 2)) AS rmse
    FROM fitted f GROUP BY hotel_id
)
