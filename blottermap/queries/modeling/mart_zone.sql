-- The zone mart.
-- uses: join_nearest_vintage
SELECT
    month_start, zcta, neighborhood, offense_category, offense_type,
    census.* EXCLUDE (month_start, zcta, offense_count, offense_rows),
    month_avg_high_temp_c, month_total_precip_mm, totals.offense_count
FROM join_monthly_weather totals JOIN join_nearest_vintage census USING (month_start, zcta)
