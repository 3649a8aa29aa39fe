-- The rank table of an undisturbed run, summarised per month.
SELECT month_visited, count(*) AS hotel_rows, sum(visit_count)::BIGINT AS visits,
    max(visit_count) AS top_visit_count
FROM visit_counts GROUP BY ALL
