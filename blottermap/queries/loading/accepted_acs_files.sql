-- The census responses that are an array of at least two arrays.
SELECT file_name, acs_year, try_cast(try_cast(body AS JSON) AS VARCHAR[][]) AS lines
FROM acs_files
WHERE len(lines) >= 2
