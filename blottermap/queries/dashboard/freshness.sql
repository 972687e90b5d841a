-- The last load, latest month and size of the offense table.
-- uses: parsed_offenses
SELECT max(_loaded_at) AS last_refreshed, max(report_month) AS data_through, count(*) AS total_rows FROM parsed_offenses
