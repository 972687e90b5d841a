-- The hourly rollup.
-- uses: parsed_offenses
SELECT
    occur_hour, offense_category, neighborhood, report_month_year,
    make_date(year(occur_date), month(occur_date), 1) AS month_start, sum(amount)::BIGINT AS offense_count
FROM parsed_offenses
WHERE occur_hour IS NOT NULL AND occur_date IS NOT NULL
GROUP BY ALL
