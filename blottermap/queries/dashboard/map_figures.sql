-- What the map shows for each zone, without the geometry.
-- uses: join_zone_labels
SELECT
    zcta, neighborhood, total, coalesce(population, 0) AS population,
    coalesce(round((1000 * total / nullif(population, 0))::DECIMAL(38, 9), 1), 0)::DOUBLE AS rate
FROM join_zone_labels
