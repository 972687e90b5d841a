-- Each zone's correlation of its monthly total with the real weather.
-- uses: join_nearest_vintage
SELECT
    zcta,
    nullif(corr(offense_count, avg_temp_max_c), 'nan') AS r_temp,
    nullif(corr(offense_count, total_precip_mm), 'nan') AS r_precip
FROM join_nearest_vintage LEFT JOIN agg_weather_monthly USING (month_start)
WHERE year(month_start) >= 2022
GROUP BY ALL
