-- Readings and id spellings per place.
SELECT country, city, count(*) AS readings, count(DISTINCT id) AS distinct_ids
FROM hotel_weather GROUP BY ALL
