-- Each booking row with each month that it visits.
SELECT booking_id, hotel_id, strftime(month, '%Y-%m') AS month_visited,
    (date_diff('month', month_start, month) + 1)::INTEGER AS month_number
FROM visits JOIN dates ON srch_ci = text
