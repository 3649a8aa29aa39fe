-- The correlation of each hotel's temperature with its stays in house.
SELECT hotel_id, count(*) AS day_count, avg(demand) AS mean_demand,
    CASE WHEN count(*) >= 3 AND count(DISTINCT demand) > 1 AND count(DISTINCT temperature) > 1
        THEN corr(temperature, demand) END AS correlation
FROM (
    SELECT d.*, count(booking_id) AS demand
    FROM hotel_days d LEFT JOIN valid_stays s
        ON s.hotel_id = d.hotel_id AND check_in <= weather_day AND weather_day < check_out
    GROUP BY ALL)
GROUP BY hotel_id
