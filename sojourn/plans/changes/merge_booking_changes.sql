-- The bookings that remain after all changes.
SELECT * FROM live_bookings
