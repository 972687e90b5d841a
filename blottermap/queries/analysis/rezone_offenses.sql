-- Offenses per pair of stored and downloaded zone.
-- uses: zoned_offenses
SELECT old.zcta AS old_zcta, new.zcta AS new_zcta, count(*) AS row_count, sum(amount)::BIGINT AS total
FROM zoned_offenses old LEFT JOIN point_covers new ON release = 'downloaded' AND x = open_data_lon AND y = open_data_lat
GROUP BY ALL
