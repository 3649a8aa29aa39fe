-- Each hotel's rows in both feeds.
SELECT hotel_id,
    CASE WHEN hotel_id IS NULL THEN 'no_key' WHEN bool_and(booked) THEN 'bookings_only'
        WHEN bool_or(booked) THEN 'both' ELSE 'weather_only' END AS status,
    count(*) FILTER (booked) AS booking_rows, count(*) FILTER (NOT booked) AS weather_rows,
    count(DISTINCT id) AS id_spellings
FROM (
    SELECT hotel_id, id, false AS booked FROM hotel_weather LEFT JOIN hotel_numbers USING (id)
    UNION ALL SELECT hotel_id, NULL, true FROM bookings)
GROUP BY hotel_id
