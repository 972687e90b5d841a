-- Reporting lags per category and report year, read from the sorted list of all lags.
-- uses: parsed_offenses
SELECT
    offense_category, report_year, len(lags) AS row_count, other_month_rows,
    lags[(50 * len(lags) + 99) // 100] AS p50_days,
    lags[(90 * len(lags) + 99) // 100] AS p90_days,
    lags[(99 * len(lags) + 99) // 100] AS p99_days
FROM (
    SELECT
        offense_category, year(report_date)::INTEGER AS report_year,
        list_sort(list((report_date - occur_date)::INTEGER)) AS lags,
        count(*) FILTER (last_day(report_date) <> last_day(occur_date)) AS other_month_rows
    FROM parsed_offenses
    WHERE report_date - occur_date IS NOT NULL
    GROUP BY ALL
)
