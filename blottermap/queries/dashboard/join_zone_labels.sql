-- Zone figures with the main neighborhood.
-- uses: agg_zone_stats, primary_neighborhood
SELECT zcta, labels.primary_neighborhood AS neighborhood, stats.* EXCLUDE (zcta)
FROM agg_zone_stats stats LEFT JOIN primary_neighborhood labels USING (zcta)
