-- The total and the greatest census figures of each zone.
-- uses: shown_zone_mart
SELECT
    zcta,
    sum(offense_count)::BIGINT AS total,
    max(COLUMNS(['population', 'poverty_rate_pct', 'median_household_income']))
FROM shown_zone_mart
GROUP BY ALL
