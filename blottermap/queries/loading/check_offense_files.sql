-- The verdict on every offense file and its run.
-- uses: csv_records
WITH verdicts AS (
    SELECT
        file_name, run_at, file_year, coalesce(records, 0) AS records,
        CASE
            WHEN (length(body) - length(replace(body, '"', ''))) % 2 = 1 THEN 'a quote never closes'
            WHEN misfits > 0 THEN 'a record does not have 18 fields'
        END AS reason
    FROM offense_files
    LEFT JOIN (
        SELECT file_name, count(*) AS records, count_if(len(fields) <> 18) AS misfits FROM csv_records GROUP BY ALL
    )
        USING (file_name)
)
SELECT
    file_name, run_at, file_year, reason IS NULL AS ok, if(reason IS NULL, records, NULL) AS record_count,
    count(reason) OVER (PARTITION BY run_at) = 0 AS run_ok, reason
FROM verdicts
