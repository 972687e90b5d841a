-- The hour-of-day chart of every filter set.
-- uses: selected_hourly_rows
SELECT filter_id, occur_hour AS hour, sum(offense_count)::BIGINT AS total
FROM selected_hourly_rows
WHERE offense_count IS NOT NULL
GROUP BY ALL
