-- Arrivals per hotel and month, by each booking's latest version before each cutoff.
WITH versions AS (
    SELECT booking_id, change_id, stamp, op, hotel_id, date_trunc('month', strict_date) AS month
    FROM (
        SELECT booking_id, change_id, epoch_us(changed_at) AS stamp, op, hotel_id, srch_ci
        FROM booking_changes
        UNION SELECT booking_id, NULL, epoch_us(booked_at), 'book', hotel_id, srch_ci FROM bookings)
    LEFT JOIN dates ON srch_ci = text
),
cutoffs AS (
    SELECT DISTINCT booking_id, month AS asked, unnest([90, 30, 0]) AS days_before FROM versions
),
known AS (
    SELECT * FROM cutoffs JOIN versions USING (booking_id)
    WHERE stamp < epoch_us(asked::TIMESTAMP - to_days(days_before))
    QUALIFY row_number() OVER (
        PARTITION BY booking_id, asked, days_before
        ORDER BY change_id IS NULL, stamp DESC, change_id DESC) = 1
)
SELECT hotel_id, strftime(month, '%Y-%m') AS check_in_month, days_before, count(*) AS on_the_books
FROM known WHERE month = asked AND op <> 'cancel' AND hotel_id IS NOT NULL GROUP BY ALL
