-- Each hotel's five rivals with the most similar guests, from all pairs.
WITH guests AS (
    SELECT *, count(*) OVER (PARTITION BY hotel_id) AS size
    FROM (SELECT DISTINCT user_id, hotel_id FROM bookings)
    WHERE user_id IS NOT NULL AND hotel_id IS NOT NULL
),
rivals AS (
    SELECT a.hotel_id, b.hotel_id AS rival_id, count(*) AS shared_guests,
        count(*) / (a.size + b.size - count(*)) AS similarity
    FROM guests a JOIN guests b ON a.user_id = b.user_id AND a.hotel_id <> b.hotel_id
    GROUP BY a.hotel_id, b.hotel_id, a.size, b.size HAVING count(*) >= 2
)
SELECT hotel_id,
    row_number() OVER (PARTITION BY hotel_id ORDER BY similarity DESC, rival_id)::INTEGER AS rank,
    rival_id, shared_guests, similarity
FROM rivals QUALIFY rank <= 5
