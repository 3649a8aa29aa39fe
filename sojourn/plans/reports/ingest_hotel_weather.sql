-- Every delivered weather row, unchanged.
SELECT * FROM hotel_weather
