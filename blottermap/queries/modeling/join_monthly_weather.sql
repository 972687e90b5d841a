-- Totals at the grain of the zone mart, with the month's weather.
-- uses: zoned_offenses, agg_weather_monthly
SELECT totals.*, avg_temp_max_c AS month_avg_high_temp_c, total_precip_mm AS month_total_precip_mm
FROM (
    SELECT
        make_date(year(event_date), month(event_date), 1) AS month_start, zcta, neighborhood, offense_category,
        offense_type, sum(amount)::BIGINT AS offense_count, count(*) AS offense_rows
    FROM zoned_offenses
    WHERE zcta IS NOT NULL AND event_date IS NOT NULL
    GROUP BY ALL
) totals
LEFT JOIN agg_weather_monthly USING (month_start)
