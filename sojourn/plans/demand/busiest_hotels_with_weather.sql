-- Each month's ten busiest hotels with their names and extremes.
SELECT month_visited, rank, k.hotel_id, name, visit_count,
    max(avg_tmpr_c) AS max_temp, min(avg_tmpr_c) AS min_temp
FROM known_hotel_ranks k
LEFT JOIN hotels USING (hotel_id)
LEFT JOIN readings r
    ON r.hotel_id = k.hotel_id AND wthr_date[1:7] = month_visited AND isfinite(avg_tmpr_c)
WHERE rank <= 10
GROUP BY ALL
