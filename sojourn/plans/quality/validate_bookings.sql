-- Each booking's first fault, and how often it was delivered.
SELECT booking_id,
    CASE WHEN hotel_id IS NULL THEN 'no_hotel'
        WHEN hotel_id NOT IN (SELECT hotel_id FROM hotels) THEN 'unknown_hotel'
        WHEN i.is_blank OR o.is_blank THEN 'missing_date'
        WHEN i.strict_date IS NULL OR o.strict_date IS NULL THEN 'malformed_date'
        WHEN o.strict_date < i.strict_date THEN 'reversed_dates'
        WHEN o.strict_date = i.strict_date THEN 'no_nights'
        ELSE 'ok' END AS status,
    copies
FROM (SELECT booking_id, hotel_id, srch_ci, srch_co, count(*) AS copies FROM bookings GROUP BY ALL)
JOIN dates i ON srch_ci IS NOT DISTINCT FROM i.text
JOIN dates o ON srch_co IS NOT DISTINCT FROM o.text
