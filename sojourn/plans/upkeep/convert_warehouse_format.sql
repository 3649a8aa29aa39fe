-- The rows and the different rows of the seven tables after the reload and the merge.
WITH sizes (table_name, row_count, distinct_rows) AS (
    SELECT 'bookings', count(*), count(DISTINCT booking_id) FROM bookings
    UNION ALL SELECT 'hotel_weather', count(*), count(DISTINCT w) FROM hotel_weather w
    UNION ALL SELECT 'hotel_weather_temp', count(*), count(*) FROM listing_months
    UNION ALL SELECT 'hotel_months_count', count(*), count(*) FROM visit_ranks
    UNION ALL SELECT 'hotel_weather_and_trend', count(*), count(*) FROM stay_trends
    UNION ALL SELECT 'current_bookings', count(*), count(*) FROM live_bookings
    UNION ALL
    SELECT 'bookings_by_month',
        count(*) FILTER (reloaded IS NOT true) + count(DISTINCT booking_id) FILTER (reloaded),
        count(DISTINCT booking_id)
    FROM (
        SELECT booking_id, strict_date BETWEEN '2024-01-01' AND '2024-03-31' AS reloaded
        FROM bookings LEFT JOIN dates ON srch_ci = text)
)
SELECT table_name, 'orc' AS table_format, row_count, distinct_rows FROM sizes
