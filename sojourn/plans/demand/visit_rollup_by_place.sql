-- Monthly visits per city, per country and overall.
SELECT month_visited, place_level, if(place_level <> 'all', country, NULL) AS country,
    if(place_level = 'city', city, NULL) AS city, sum(visit_count)::BIGINT AS visits,
    count(*) AS hotel_count, arg_min(hotel_id, rank) AS busiest_hotel_id
FROM (
    SELECT *, unnest(['city', 'country', 'all']) AS place_level
    FROM known_hotel_ranks LEFT JOIN hotels USING (hotel_id))
GROUP BY 1, 2, 3, 4
