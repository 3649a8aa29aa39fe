-- Rows and bookings per check-in month, without repeats in the reloaded months.
SELECT check_in_month,
    if(check_in_month BETWEEN '2024-01' AND '2024-03', count(DISTINCT booking_id), count(*))
        AS row_count,
    count(DISTINCT booking_id) AS booking_count
FROM (
    SELECT booking_id, coalesce(strftime(strict_date, '%Y-%m'), 'unknown') AS check_in_month
    FROM bookings LEFT JOIN dates ON srch_ci = text)
GROUP BY check_in_month
