-- Each stay compared with every other stay of its user.
SELECT a.booking_id, a.user_id, count(*) AS overlap_count,
    count(*) FILTER (a.hotel_id = b.hotel_id) AS same_hotel_count
FROM valid_stays a JOIN valid_stays b
    ON a.user_id = b.user_id AND a.booking_id <> b.booking_id
    AND a.check_in < b.check_out AND b.check_in < a.check_out
GROUP BY ALL
