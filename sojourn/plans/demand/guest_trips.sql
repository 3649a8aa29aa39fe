-- Each user's stays, merged where they overlap or touch.
WITH marked AS (
    SELECT *, coalesce(check_in > max(check_out) OVER (
        PARTITION BY user_id ORDER BY check_in, booking_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens
    FROM valid_stays WHERE user_id IS NOT NULL
)
SELECT user_id, min(check_in) AS trip_start, max(check_out) AS trip_end, count(*) AS stays,
    count(DISTINCT hotel_id) AS hotel_count, trip_end - trip_start > 7 AS is_extended
FROM (SELECT *, count_if(opens) OVER (PARTITION BY user_id ORDER BY check_in) AS trip FROM marked)
GROUP BY user_id, trip
