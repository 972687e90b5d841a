-- The census chart of every filter set.
-- uses: filtered_zone_map
SELECT
    filter_id, zcta,
    sum(offense_count)::BIGINT AS total_offenses,
    max(selected.population) AS population,
    round(max(poverty_rate_pct)::DECIMAL(38, 9), 1)::DOUBLE AS poverty_rate_pct,
    max(median_household_income) AS median_income,
    labels.neighborhood AS primary_neighborhood
FROM selected_zone_rows selected JOIN filtered_zone_map labels USING (filter_id, zcta)
WHERE selected.population > 0
GROUP BY ALL
