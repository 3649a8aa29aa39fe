-- Visits and rank beside those of the month and the year before.
SELECT now.hotel_id, now.month_visited, now.visit_count, now.rank,
    now.visit_count / sum(now.visit_count) OVER (PARTITION BY now.month) AS visit_share,
    coalesce(previous.visit_count, 0) AS previous_count, previous.rank AS previous_rank,
    coalesce(year_ago.visit_count, 0) AS year_ago_count
FROM known_hotel_ranks now
LEFT JOIN known_hotel_ranks previous
    ON previous.hotel_id = now.hotel_id AND previous.month = now.month - INTERVAL 1 MONTH
LEFT JOIN known_hotel_ranks year_ago
    ON year_ago.hotel_id = now.hotel_id AND year_ago.month = now.month - INTERVAL 1 YEAR
