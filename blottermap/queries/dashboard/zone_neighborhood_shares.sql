-- How offenses divide between zones and neighborhoods.
-- uses: shown_zone_mart
SELECT
    *,
    total / nullif(sum(total) OVER (PARTITION BY zcta), 0) AS share_of_zone,
    total / nullif(sum(total) OVER (PARTITION BY neighborhood), 0) AS share_of_neighborhood,
    neighborhood = first(neighborhood) OVER (PARTITION BY zcta ORDER BY total DESC, neighborhood) AS is_primary
FROM (SELECT zcta, neighborhood, sum(offense_count)::BIGINT AS total FROM shown_zone_mart GROUP BY ALL)
WHERE neighborhood IS NOT NULL
