-- Offenses per map tile, computed for each zoom level separately.
-- uses: parsed_offenses
SELECT
    zoom::INTEGER AS zoom,
    floor(2 ^ zoom * (open_data_lon + 180) / 360)::INTEGER AS tile_x,
    floor(2 ^ zoom * (1 - asinh(tan(radians(open_data_lat))) / pi()) / 2)::INTEGER AS tile_y,
    count(*) AS row_count,
    sum(amount)::BIGINT AS total
FROM (SELECT *, unnest(range(8, 17)) AS zoom FROM parsed_offenses)
WHERE abs(open_data_lat) <= 85 AND open_data_lon >= -180 AND open_data_lon < 180
GROUP BY ALL
