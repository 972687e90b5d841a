-- The daily weather, unchanged.
SELECT * FROM weather_daily
