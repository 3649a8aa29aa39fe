-- The hotel's curve, averaged day by day, for each extended stay without any temperature.
SELECT hotel_id, srch_ci, srch_co,
    avg(base_level + cos_weight * cos(x) + sin_weight * sin(x)) AS expected_temperature
FROM (
    SELECT s.*, 2 * pi() / 365.25 * unnest(
        generate_series(check_in - DATE '1970-01-01', check_out - DATE '1970-01-01')) AS x
    FROM long_stays s ANTI JOIN hotel_days d
        ON s.hotel_id = d.hotel_id AND weather_day BETWEEN check_in AND check_out)
JOIN seasonal_curves USING (hotel_id)
GROUP BY ALL
