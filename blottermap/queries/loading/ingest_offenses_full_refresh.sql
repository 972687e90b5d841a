-- The newest sound download of each year, or the stored table if there is none.
-- uses: loadable_records
SELECT * EXCLUDE (is_newest) FROM loadable_records WHERE is_newest
UNION ALL
SELECT * FROM offenses WHERE NOT EXISTS (FROM check_offense_files WHERE run_ok)
