-- Reporting lags per neighborhood, read from the sorted list of all lags.
-- uses: parsed_offenses
SELECT
    neighborhood, len(lags) AS row_count,
    lags[(50 * len(lags) + 99) // 100] AS p50_days,
    lags[(90 * len(lags) + 99) // 100] AS p90_days,
    lags[(99 * len(lags) + 99) // 100] AS p99_days
FROM (
    SELECT neighborhood, list_sort(list((report_date - occur_date)::INTEGER)) AS lags
    FROM parsed_offenses
    WHERE neighborhood IS NOT NULL AND report_date - occur_date IS NOT NULL
    GROUP BY ALL
)
