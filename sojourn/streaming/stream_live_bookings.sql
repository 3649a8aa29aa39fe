-- The bookings that remain per hotel after all changes.
SELECT hotel_id, count(*) AS live_bookings, count(last_change_id) AS changed_bookings
FROM live_bookings GROUP BY ALL
