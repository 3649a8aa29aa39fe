-- Runs of consecutive months in the top ten.
WITH leaders AS (
    SELECT *, month - INTERVAL 1 MONTH IS DISTINCT FROM lag(month) OVER (
        PARTITION BY hotel_id ORDER BY month) AS opens
    FROM known_hotel_ranks WHERE rank <= 10
)
SELECT hotel_id, min(month_visited) AS first_month, max(month_visited) AS last_month,
    count(*)::INTEGER AS month_count, min(rank) AS best_rank, sum(visit_count)::BIGINT AS visits
FROM (SELECT *, count_if(opens) OVER (PARTITION BY hotel_id ORDER BY month) AS streak FROM leaders)
GROUP BY hotel_id, streak
