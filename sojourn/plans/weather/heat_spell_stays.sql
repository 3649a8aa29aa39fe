-- Runs of three or more hot days, and the stays that share a day with each.
WITH spells AS (
    SELECT hotel_id, min(weather_day) AS spell_start, max(weather_day) AS spell_end,
        max(temperature) AS peak_temperature
    FROM (
        SELECT *, weather_day - row_number() OVER (
            PARTITION BY hotel_id ORDER BY weather_day)::INTEGER AS spell
        FROM hotel_days WHERE temperature >= 25)
    GROUP BY hotel_id, spell HAVING count(*) >= 3
)
SELECT spells.*, count(booking_id) AS stays
FROM spells LEFT JOIN valid_stays s
    ON s.hotel_id = spells.hotel_id AND check_in <= spell_end AND check_out >= spell_start
GROUP BY ALL
