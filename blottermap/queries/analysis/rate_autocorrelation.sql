-- Local Moran's I of the map's rates.
-- uses: agg_zone_stats, zone_adjacency
WITH rates AS (SELECT zcta, 1000 * total / population AS rate FROM agg_zone_stats WHERE population > 0),
compared AS (
    SELECT own.zcta, own.rate, count(other.rate) AS neighbor_count, avg(other.rate) AS neighbor_rate
    FROM rates own LEFT JOIN zone_adjacency USING (zcta) LEFT JOIN rates other ON other.zcta = neighbor_zcta
    GROUP BY ALL
)
SELECT *, (rate - avg(rate) OVER ()) * (neighbor_rate - avg(rate) OVER ()) / nullif(var_pop(rate) OVER (), 0) AS local_i
FROM compared
