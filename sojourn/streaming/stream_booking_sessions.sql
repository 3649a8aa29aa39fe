-- Each user's bookings, split where more than thirty minutes pass.
WITH marked AS (
    SELECT *, coalesce(epoch_us(booked_at) - lag(epoch_us(booked_at)) OVER (
        PARTITION BY user_id ORDER BY booked_at) > 30 * 60e6, true) AS opens
    FROM (SELECT DISTINCT booking_id, user_id, booked_at, hotel_id FROM bookings)
    WHERE user_id IS NOT NULL AND booked_at IS NOT NULL
)
SELECT user_id, min(booked_at) AS session_start, max(booked_at) AS session_end,
    count(*) AS booking_count, count(DISTINCT hotel_id) AS hotel_count
FROM (
    SELECT *, count_if(opens) OVER (PARTITION BY user_id ORDER BY booked_at) AS sitting FROM marked)
GROUP BY user_id, sitting
