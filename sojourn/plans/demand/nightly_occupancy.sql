-- Stays, rooms and arrivals per hotel and night.
SELECT hotel_id, check_in + night_no::INTEGER AS night, count(*) AS stays,
    sum(greatest(srch_rm_cnt, 1))::BIGINT AS rooms, count(*) FILTER (night_no = 0) AS arrivals
FROM (SELECT *, unnest(range(nights)) AS night_no FROM valid_stays)
GROUP BY ALL
