-- The unrounded monthly series: the mean over zones of each zone's repeated precipitation, and the real amount.
-- uses: shown_zone_mart
SELECT
    month_start,
    sum(total)::BIGINT AS total,
    avg_temp_max_c AS high_c,
    avg(mart_rows * total_precip_mm) AS dashboard_precip_mm,
    total_precip_mm AS monthly_precip_mm
FROM (SELECT month_start, zcta, count(*) AS mart_rows, sum(offense_count) AS total FROM shown_zone_mart GROUP BY ALL)
LEFT JOIN agg_weather_monthly USING (month_start)
GROUP BY ALL
