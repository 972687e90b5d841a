-- Zoned offenses with the weather of their event date.
-- uses: join_point_in_polygon
SELECT * EXCLUDE (obs_date)
FROM (SELECT *, ifnull(occur_date, report_date) AS obs_date FROM join_point_in_polygon)
LEFT JOIN (
    SELECT obs_date, temp_max_c AS daily_high_temp_c, precip_mm AS daily_precip_mm FROM weather_daily
) USING (obs_date)
