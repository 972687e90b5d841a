-- The records of the runs without a bad file, and whether theirs is the newest such run for their file's year.
-- uses: scan_offense_csv
SELECT records.* EXCLUDE (file_name, file_year), is_newest
FROM scan_offense_csv records
JOIN (
    SELECT file_name, run_at = max(run_at) OVER (PARTITION BY file_year) AS is_newest
    FROM check_offense_files
    WHERE run_ok
)
    USING (file_name)
