-- Every reading within each extended stay.
SELECT s.hotel_id, srch_ci, srch_co, wthr_date, (weather_day - check_in)::INTEGER AS day_number,
    avg_tmpr_c
FROM long_stays s JOIN readings r
    ON s.hotel_id = r.hotel_id AND weather_day BETWEEN check_in AND check_out
