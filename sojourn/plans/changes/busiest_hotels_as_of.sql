-- Each month's ten busiest hotels by the last version of each booking from before 2024.
WITH states AS (
    SELECT * FROM (
        SELECT booking_id, hotel_id, srch_ci, srch_co, op, changed_at, change_id
        FROM booking_changes WHERE changed_at < TIMESTAMPTZ '2024-01-01 00:00:00Z'
        UNION ALL
        SELECT booking_id, hotel_id, srch_ci, srch_co, 'original', NULL, NULL
        FROM bookings WHERE booked_at IS NULL OR booked_at < TIMESTAMPTZ '2024-01-01 00:00:00Z')
    QUALIFY row_number() OVER (
        PARTITION BY booking_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
)
SELECT hotel_id, strftime(month, '%Y-%m') AS month_visited, count(*) AS visit_count,
    row_number() OVER (
        PARTITION BY month ORDER BY count(*) DESC, hotel_id NULLS FIRST)::INTEGER AS rank
FROM (
    SELECT hotel_id,
        unnest(generate_series(i.month_start, o.month_start, INTERVAL 1 MONTH)) AS month
    FROM states JOIN dates i ON srch_ci = i.text JOIN dates o ON srch_co = o.text
    WHERE op <> 'cancel')
GROUP BY hotel_id, month
QUALIFY rank <= 10
