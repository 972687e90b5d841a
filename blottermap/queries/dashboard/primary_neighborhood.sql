-- The main neighborhood of each zone.
-- uses: zone_neighborhood_shares
SELECT zcta, neighborhood AS primary_neighborhood FROM zone_neighborhood_shares WHERE is_primary
