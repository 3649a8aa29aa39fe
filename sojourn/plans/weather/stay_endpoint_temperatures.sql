-- The highest reading on the first and the last day of each stay.
SELECT *,
    (SELECT max(avg_tmpr_c) FROM readings WHERE hotel_id = s.hotel_id AND wthr_date = srch_ci)
        AS check_in_temperature,
    (SELECT max(avg_tmpr_c) FROM readings WHERE hotel_id = s.hotel_id AND wthr_date = srch_co)
        AS check_out_temperature
FROM (
    SELECT hotel_id, srch_ci, srch_co, count(*) AS booking_rows
    FROM dated_bookings WHERE nights >= 0 GROUP BY ALL) s
