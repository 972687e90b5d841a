-- The offense table after all sound runs: every row that no later run deletes.
-- uses: loadable_records
WITH reloads AS (SELECT DISTINCT run_at, file_year FROM check_offense_files WHERE run_ok)
SELECT * FROM offenses ANTI JOIN reloads ON ends_with(report_month_year, file_year)
UNION ALL
SELECT * EXCLUDE (is_newest)
FROM loadable_records
ANTI JOIN reloads ON ends_with(report_month_year, file_year) AND run_at > _loaded_at
