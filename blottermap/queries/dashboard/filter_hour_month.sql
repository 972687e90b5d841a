-- What each filter set selects from the hourly rollup.
-- uses: selected_hourly_rows
SELECT filter_id, count(offense_count) AS mart_rows, coalesce(sum(offense_count), 0)::BIGINT AS total
FROM selected_hourly_rows
GROUP BY ALL
