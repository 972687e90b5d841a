-- The newest non-null value of each measure and day. Stored values have no fetch time and so come last.
-- uses: scan_weather_json
SELECT
    obs_date,
    any_value(COLUMNS(['temp_max_c', 'precip_mm']) ORDER BY fetched_at DESC NULLS LAST, file_name DESC, day_no DESC)
FROM (FROM scan_weather_json UNION ALL BY NAME FROM weather_daily)
WHERE obs_date IS NOT NULL
GROUP BY ALL
