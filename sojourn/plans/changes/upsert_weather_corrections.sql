-- The readings that stand after all corrections.
SELECT * FROM corrected_weather
