-- Percentiles picked from each hotel's sorted stay lengths.
SELECT hotel_id, stays, lengths[(stays * 50 + 99) // 100] AS median_nights,
    lengths[(stays * 90 + 99) // 100] AS p90_nights,
    lengths[(stays * 99 + 99) // 100] AS p99_nights,
    lengths[stays] AS max_nights, extended_share
FROM (
    SELECT hotel_id, count(*) AS stays, list(nights ORDER BY nights) AS lengths,
        avg((nights > 7)::INTEGER) AS extended_share
    FROM valid_stays GROUP BY ALL)
