-- The months that have precipitation values.
-- uses: weather_monthly
SELECT month, total, avg_precip_mm AS precip_mm FROM weather_monthly WHERE precip_mm IS NOT NULL ORDER BY month
