-- The register entries that match each listing with an unreadable id.
WITH orphans AS (
    SELECT name, address, count(*) AS weather_rows
    FROM hotel_weather LEFT JOIN hotel_numbers USING (id) WHERE hotel_id IS NULL GROUP BY ALL
),
register AS (
    SELECT hotel_id, n.key AS name_key, a.key AS address_key
    FROM hotels JOIN match_keys n ON name = n.text JOIN match_keys a ON address = a.text
)
SELECT name, address, weather_rows, count(r.hotel_id) AS candidates,
    if(count(r.hotel_id) = 1, min(r.hotel_id), NULL) AS hotel_id
FROM orphans
LEFT JOIN match_keys n ON name = n.text
LEFT JOIN match_keys a ON address = a.text
LEFT JOIN register r ON name_key = n.key AND address_key = a.key
GROUP BY ALL
