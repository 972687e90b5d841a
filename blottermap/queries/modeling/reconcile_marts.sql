-- Offense rows by the rollups that they reach.
-- uses: zoned_offenses
SELECT
    report_month_year IS NOT NULL AS in_neighborhood_mart,
    occur_date IS NOT NULL AND occur_hour IS NOT NULL AS in_hourly_rollup,
    CASE
        WHEN event_date IS NULL THEN 'no_date'
        WHEN open_data_lat IS NULL OR open_data_lon IS NULL THEN 'no_point'
        WHEN zcta IS NULL THEN 'no_zone'
        WHEN year(event_date) < 2022 THEN 'before_floor'
        ELSE 'shown'
    END AS zone_status,
    count(*) AS row_count,
    sum(amount)::BIGINT AS total
FROM zoned_offenses
GROUP BY ALL
