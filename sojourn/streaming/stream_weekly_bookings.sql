-- Bookings per country in each seven-day window of booking time.
SELECT make_timestamp(epoch_us(booked_at))::DATE - days_in::INTEGER AS window_start, country,
    count(*) AS booking_count, count(*) FILTER (is_package) AS package_count
FROM (
    SELECT DISTINCT booking_id, booked_at, hotel_id, is_package, unnest(range(7)) AS days_in
    FROM bookings WHERE booked_at IS NOT NULL)
LEFT JOIN hotels USING (hotel_id)
GROUP BY ALL
