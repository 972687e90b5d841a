-- The nearest label point of each uncovered location, by trying them all.
-- uses: zoned_offenses
SELECT * EXCLUDE (best), best.zcta AS nearest_zcta, best.metres AS distance_m
FROM (
    SELECT *, (
        SELECT min({
            metres: 2 * 6371008.8 * asin(least(1, sqrt(
                sin(radians(intpt_lat - open_data_lat) / 2) ^ 2
                + cos(radians(intpt_lat)) * cos(radians(open_data_lat))
                    * sin(radians(intpt_lon - open_data_lon) / 2) ^ 2
            ))),
            zcta: zcta
        })
        FROM stg_zone_points
    ) AS best
    FROM (
        SELECT open_data_lat, open_data_lon, count(*) AS row_count
        FROM zoned_offenses
        WHERE zcta IS NULL AND abs(open_data_lat) <= 90 AND abs(open_data_lon) <= 180
        GROUP BY ALL
    )
)
