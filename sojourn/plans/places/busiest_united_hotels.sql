-- Each month's ten busiest hotels, with every visit counted under its group's lowest id.
SELECT month_visited, row_number() OVER (
        PARTITION BY month_visited ORDER BY visit_count DESC, hotel_id)::INTEGER AS rank,
    hotel_id, visit_count, visited_ids
FROM (
    SELECT strftime(month, '%Y-%m') AS month_visited,
        coalesce(canonical_id, v.hotel_id) AS hotel_id,
        count(*) AS visit_count, count(DISTINCT v.hotel_id) AS visited_ids
    FROM visits v LEFT JOIN relisted_groups g ON v.hotel_id = g.hotel_id
    WHERE v.hotel_id IS NOT NULL
    GROUP BY ALL)
QUALIFY rank <= 10
