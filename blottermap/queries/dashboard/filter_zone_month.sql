-- What each filter set selects from the zone mart.
-- uses: selected_zone_rows
SELECT filter_id, count(offense_count) AS mart_rows, coalesce(sum(offense_count), 0)::BIGINT AS total
FROM selected_zone_rows
GROUP BY ALL
