-- Every delivered booking row, unchanged.
SELECT * FROM bookings
