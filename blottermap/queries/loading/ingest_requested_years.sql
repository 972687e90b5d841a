-- What each run does if it must hold 2025 and 2026. A loaded run deletes what the one before it left to be replaced.
-- uses: scan_offense_csv
WITH runs AS (
    SELECT
        run_at,
        nullif(array_to_string([year FOR year IN ['2025', '2026'] IF year NOT IN list(file_year)], ','), '')
            AS missing_years,
        count(*) FILTER (NOT ok AND file_year IN ('2025', '2026')) AS bad_files
    FROM check_offense_files
    GROUP BY run_at
),
arrivals AS (
    SELECT NULL AS run_at, report_month_year FROM offenses
    UNION ALL
    SELECT _loaded_at, report_month_year FROM scan_offense_csv WHERE file_year IN ('2025', '2026')
),
modes AS (SELECT unnest(['incremental', 'full_refresh']) AS mode),
loads AS (
    SELECT
        mode, steps.run_at, count(arrivals.arrived) AS appended,
        count(arrivals.arrived) FILTER (mode = 'full_refresh' OR right(report_month_year, 4) IN ('2025', '2026'))
            AS replaceable,
        lag(replaceable) OVER (PARTITION BY mode ORDER BY steps.run_at NULLS FIRST) AS deleted
    FROM modes, (SELECT run_at FROM runs WHERE missing_years IS NULL AND bad_files = 0 UNION ALL SELECT NULL) AS steps
    LEFT JOIN (SELECT *, true AS arrived FROM arrivals) AS arrivals ON arrivals.run_at IS NOT DISTINCT FROM steps.run_at
    GROUP BY mode, steps.run_at
)
SELECT
    mode, run_at, appended IS NOT NULL AS loaded, missing_years, bad_files,
    coalesce(deleted, 0) AS deleted_rows,
    coalesce(appended, 0) AS appended_rows,
    (SELECT count(*) FROM offenses)
        + sum(appended_rows - deleted_rows) OVER (PARTITION BY mode ORDER BY run_at)::BIGINT AS table_rows
FROM (FROM modes, runs) LEFT JOIN loads USING (mode, run_at)
