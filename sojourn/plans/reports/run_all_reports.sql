-- The size of every table and report of a run.
SELECT 'bookings' AS output_name, count(*) AS row_count FROM bookings
UNION ALL SELECT 'hotel_weather', count(*) FROM hotel_weather
UNION ALL SELECT 'hotel_weather_temp', count(*) FROM listing_months
UNION ALL SELECT 'hotel_months_count', count(*) FROM visit_ranks
UNION ALL SELECT 'hotel_weather_and_trend', count(*) FROM stay_trends
UNION ALL SELECT 'top_temperature_ranges', least(count(*), 10) FROM listing_months
UNION ALL SELECT 'busiest_hotels_per_month', count(*) FROM visit_ranks WHERE rank <= 10
UNION ALL SELECT 'extended_stay_preview', least(count(*), 20) FROM stay_trends
