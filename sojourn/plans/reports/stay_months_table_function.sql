-- Each hotel's visits per month, and those that began earlier or end later.
SELECT hotel_id, strftime(month, '%Y-%m') AS month_visited, count(*) AS visit_count,
    count(*) FILTER (srch_ci[1:7] < strftime(month, '%Y-%m')) AS carried_in,
    count(*) FILTER (srch_co[1:7] > strftime(month, '%Y-%m')) AS carried_out
FROM visits GROUP BY hotel_id, month
