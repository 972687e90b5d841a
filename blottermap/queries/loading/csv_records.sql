-- The records after the header of every offense file, split into fields that are still in their quotes.
WITH records AS (
    SELECT
        file_name,
        regexp_extract_all(
            if(body LIKE '%' || chr(10), body, body || chr(13) || chr(10)), '(?:[^"\n]|"[^"]*")*\n'
        ) AS texts
    FROM offense_files
)
SELECT file_name, regexp_extract_all(regexp_replace(text, '\r?\n$', ','), '((?:[^",]|"[^"]*")*),', 1) AS fields
FROM (SELECT file_name, unnest(texts[2:]) AS text FROM records)
