-- Poverty against offenses per 1,000 residents.
-- uses: demographics
SELECT
    zcta, poverty_rate_pct, population, round((1000 * total_offenses / population)::DECIMAL(38, 9), 1)::DOUBLE AS rate
FROM demographics
