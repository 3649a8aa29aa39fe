-- The booking rows of more than seven nights by their loose dates.
SELECT booking_id, hotel_id, srch_ci, srch_co, i.loose_date AS check_in, o.loose_date AS check_out,
    (check_out - check_in)::INTEGER AS nights
FROM bookings JOIN dates i ON srch_ci = i.text JOIN dates o ON srch_co = o.text
WHERE nights > 7
