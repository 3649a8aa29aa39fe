-- The monthly visit ranks of the bookings that remain after all changes.
SELECT hotel_id, strftime(month, '%Y-%m') AS month_visited, count(*) AS visit_count,
    row_number() OVER (
        PARTITION BY month ORDER BY count(*) DESC, hotel_id NULLS FIRST)::INTEGER AS rank
FROM (
    SELECT hotel_id,
        unnest(generate_series(i.month_start, o.month_start, INTERVAL 1 MONTH)) AS month
    FROM live_bookings JOIN dates i ON srch_ci = i.text JOIN dates o ON srch_co = o.text)
GROUP BY hotel_id, month
