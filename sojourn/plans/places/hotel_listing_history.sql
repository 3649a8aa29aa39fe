-- The runs of days on which a hotel's commonest name and address stayed the same.
WITH listed AS (
    SELECT hotel_id, strict_date AS day, n.key AS listed_name, a.key AS listed_address
    FROM hotel_weather JOIN hotel_numbers USING (id) JOIN dates d ON wthr_date = d.text
    JOIN match_keys n ON name = n.text JOIN match_keys a ON address = a.text
    WHERE hotel_id IS NOT NULL AND strict_date IS NOT NULL AND n.key || a.key IS NOT NULL
    GROUP BY hotel_id, strict_date, n.key, a.key
    QUALIFY row_number() OVER (
        PARTITION BY hotel_id, strict_date ORDER BY count(*) DESC, n.key, a.key) = 1
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY hotel_id ORDER BY day)
        - row_number() OVER (PARTITION BY hotel_id, listed_name, listed_address ORDER BY day) AS run
    FROM listed
)
SELECT hotel_id, row_number() OVER (PARTITION BY hotel_id ORDER BY min(day))::INTEGER AS period_no,
    listed_name AS name, listed_address AS address,
    min(day) AS first_day, max(day) AS last_day, count(*) AS day_count
FROM runs GROUP BY hotel_id, listed_name, listed_address, run
