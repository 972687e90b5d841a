-- The map's zone figures of every filter set.
-- uses: selected_zone_rows
WITH names AS (
    SELECT filter_id, zcta, neighborhood, sum(offense_count) AS amount, coalesce(max(population), 0) AS residents
    FROM selected_zone_rows
    WHERE zcta IS NOT NULL
    GROUP BY ALL
)
SELECT
    filter_id, zcta,
    first(neighborhood ORDER BY neighborhood IS NULL, amount DESC, neighborhood) AS neighborhood,
    sum(amount)::BIGINT AS total,
    max(residents) AS population,
    coalesce(round((1000 * total / nullif(population, 0))::DECIMAL(38, 9), 1), 0)::DOUBLE AS rate
FROM names
GROUP BY filter_id, zcta
