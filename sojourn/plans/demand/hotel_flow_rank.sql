-- Twenty iterations of weighted PageRank over the moves of guests.
WITH RECURSIVE moves AS (
    SELECT hotel_id AS source,
        lead(hotel_id) OVER (PARTITION BY user_id ORDER BY check_in, booking_id) AS target
    FROM valid_stays WHERE user_id IS NOT NULL QUALIFY source <> target
),
shares AS (
    SELECT source, target, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
    FROM moves GROUP BY source, target
),
nodes AS (
    SELECT hotel_id, sum(arrives)::BIGINT AS moves_in, count(*) OVER () AS n
    FROM (SELECT unnest([source, target]) AS hotel_id, unnest([0, 1]) AS arrives FROM moves)
    GROUP BY hotel_id
),
scores AS (
    SELECT 0 AS iteration, hotel_id, 1 / n AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, hotel_id, 0.15 / n + 0.85 * (coalesce(received, 0) + (
        SELECT coalesce(sum(score), 0) FROM scores ANTI JOIN shares ON hotel_id = source) / n)
    FROM scores JOIN nodes USING (hotel_id)
    LEFT JOIN (
        SELECT target AS hotel_id, sum(score * share) AS received
        FROM scores JOIN shares ON hotel_id = source GROUP BY target) USING (hotel_id)
    WHERE iteration < 20
)
SELECT hotel_id, moves_in, score FROM scores JOIN nodes USING (hotel_id) WHERE iteration = 20
