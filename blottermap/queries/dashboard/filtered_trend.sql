-- The monthly trend of every filter set.
-- uses: selected_neighborhood_rows
SELECT
    filter_id,
    report_month_year AS month_label,
    strftime(report_month, '%Y-%m') AS month,
    sum(offense_count)::BIGINT AS total
FROM selected_neighborhood_rows
WHERE offense_count IS NOT NULL
GROUP BY ALL
