-- Daily zone totals beside the day's weather.
-- uses: zoned_offenses
SELECT
    zcta,
    event_date,
    count(*) AS row_count,
    sum(amount)::BIGINT AS total,
    temp_max_c AS daily_high_temp_c,
    precip_mm AS daily_precip_mm
FROM zoned_offenses LEFT JOIN weather_daily ON obs_date = event_date
WHERE zcta IS NOT NULL AND event_date IS NOT NULL
GROUP BY ALL
