-- The figures of the inhabited zones.
-- uses: primary_neighborhood
SELECT
    zcta,
    sum(offense_count)::BIGINT AS total_offenses,
    max(population) AS population,
    round(max(poverty_rate_pct)::DECIMAL(38, 9), 1)::DOUBLE AS poverty_rate_pct,
    max(median_household_income) AS median_income,
    labels.primary_neighborhood
FROM join_nearest_vintage months LEFT JOIN primary_neighborhood labels USING (zcta)
WHERE year(month_start) >= 2022 AND months.population > 0
GROUP BY ALL
ORDER BY total_offenses DESC, zcta
