-- All hotels that each hotel reaches in steps of at most 2 km.
WITH RECURSIVE neighbours AS (SELECT hotel_id, other_id FROM hotel_distances WHERE km <= 2),
reached AS (
    SELECT * FROM neighbours
    UNION
    SELECT r.hotel_id, n.other_id FROM reached r JOIN neighbours n ON r.other_id = n.hotel_id
)
SELECT hotel_id, min(other_id) AS area_id, nullif(count(other_id), 0) AS area_size
FROM hotels LEFT JOIN reached USING (hotel_id) GROUP BY ALL
