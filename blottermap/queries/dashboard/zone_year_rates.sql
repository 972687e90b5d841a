-- Offenses per 1,000 residents for each zone and year.
-- uses: join_nearest_vintage
SELECT *, 1000 * total / nullif(population, 0) AS rate
FROM (
    SELECT
        zcta, year(month_start)::INTEGER AS event_year, sum(offense_count)::BIGINT AS total, acs_year, population,
        poverty_rate_pct, median_household_income
    FROM join_nearest_vintage
    GROUP BY ALL
)
