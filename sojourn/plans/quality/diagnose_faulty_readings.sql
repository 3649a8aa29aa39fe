-- The readings 15 degrees or more from the lower median of the seven days around them.
WITH weeks AS (
    SELECT d.hotel_id, d.weather_day, quantile_disc(near.temperature, 0.5) AS typical
    FROM hotel_days d JOIN hotel_days near
        ON d.hotel_id = near.hotel_id AND abs(d.weather_day - near.weather_day) <= 3
    GROUP BY ALL HAVING count(*) >= 3
),
faults AS (
    SELECT hotel_id, weather_day, avg_tmpr_c AS temperature, typical, count(*) AS readings,
        (avg_tmpr_c - 32) * 5 / 9 AS celsius
    FROM readings JOIN weeks USING (hotel_id, weather_day)
    WHERE isfinite(avg_tmpr_c) AND abs(avg_tmpr_c - typical) >= 15
    GROUP BY ALL
)
SELECT * EXCLUDE (celsius), if(abs(celsius - typical) <= 6, 'fahrenheit', 'spike') AS fault,
    if(fault = 'fahrenheit', celsius, NULL) AS repaired
FROM faults
