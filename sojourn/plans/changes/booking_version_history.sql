-- Every version of every booking, the original first.
SELECT booking_id, row_number() OVER versions::INTEGER AS version_no, change_id, hotel_id,
    srch_ci, srch_co, cancelled, valid_from, lead(valid_from) OVER versions AS valid_to,
    lead(booking_id) OVER versions IS NULL AS is_current
FROM (
    SELECT booking_id, change_id, hotel_id, srch_ci, srch_co, op = 'cancel' AS cancelled,
        changed_at AS valid_from
    FROM booking_changes
    UNION SELECT booking_id, NULL, hotel_id, srch_ci, srch_co, false, booked_at FROM bookings)
WINDOW versions AS (PARTITION BY booking_id ORDER BY change_id IS NOT NULL, valid_from, change_id)
