-- Each booking once.
SELECT DISTINCT * FROM bookings
