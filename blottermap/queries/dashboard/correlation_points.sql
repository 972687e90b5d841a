-- The months that have a temperature.
-- uses: weather_monthly
SELECT * FROM weather_monthly WHERE avg_high_c IS NOT NULL ORDER BY month
