-- Monthly zone totals with the nearest census vintage.
-- uses: join_monthly_weather, stg_acs
SELECT totals.*, acs_year, population, poverty_universe, poverty_count, poverty_rate_pct, median_household_income
FROM (
    SELECT month_start, zcta, sum(offense_count)::BIGINT AS offense_count, sum(offense_rows)::BIGINT AS offense_rows
    FROM join_monthly_weather
    GROUP BY ALL
) totals
LEFT JOIN stg_acs USING (zcta)
QUALIFY row_number(
    
) OVER (PARTITION BY month_start, zcta ORDER BY abs(year(month_start) - acs_year::INTEGER), acs_year) = 1
