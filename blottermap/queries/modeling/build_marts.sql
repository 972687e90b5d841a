-- A summary of each month of both marts.
-- uses: mart_neighborhood, mart_zone
SELECT
    'mart_zone' AS mart, month_start, count(*) AS mart_rows, sum(offense_count)::BIGINT AS total,
    count(acs_year) AS rows_with_survey,
    count(*) FILTER (month_avg_high_temp_c IS NOT NULL OR month_total_precip_mm IS NOT NULL) AS rows_with_weather
FROM mart_zone
GROUP BY ALL
UNION ALL
SELECT 'mart_neighborhood', report_month, count(*), sum(offense_count)::BIGINT, 0, 0
FROM mart_neighborhood
GROUP BY report_month
