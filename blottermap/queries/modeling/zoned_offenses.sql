-- Every parsed offense row with its zone.
-- uses: point_covers
SELECT parsed_offenses.*, zcta
FROM parsed_offenses LEFT JOIN point_covers ON release = 'stored' AND x = open_data_lon AND y = open_data_lat
