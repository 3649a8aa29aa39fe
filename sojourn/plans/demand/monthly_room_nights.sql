-- Room nights and the peak night per hotel and month.
SELECT hotel_id, strftime(night, '%Y-%m') AS stay_month, sum(rooms)::BIGINT AS room_nights,
    max(rooms)::BIGINT AS peak_rooms, first(night ORDER BY rooms DESC, night) AS peak_night
FROM (
    SELECT hotel_id, check_in + night_no::INTEGER AS night, sum(greatest(srch_rm_cnt, 1)) AS rooms
    FROM (SELECT *, unnest(range(nights)) AS night_no FROM valid_stays)
    GROUP BY ALL)
GROUP BY ALL
