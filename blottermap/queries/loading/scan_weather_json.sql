-- The days of all weather responses.
WITH arrays AS (
    SELECT
        file_name, fetched_at,
        json_extract(doc, '$.daily.time[*]') AS days,
        json_extract(doc, '$.daily.temperature_2m_max[*]') AS highs,
        json_extract(doc, '$.daily.precipitation_sum[*]') AS sums
    FROM (SELECT *, try_cast(body AS JSON) AS doc FROM weather_files)
)
SELECT
    file_name, day_no::INTEGER AS day_no, fetched_at,
    try_cast(regexp_extract(day, '^"([0-9]{4}-[0-9]{2}-[0-9]{2})"$', 1) AS DATE) AS obs_date,
    try_cast(high::VARCHAR || '' AS DOUBLE) AS temp_max_c,
    try_cast(precip::VARCHAR || '' AS DOUBLE) AS precip_mm
FROM (
    SELECT
        file_name,
        fetched_at,
        unnest(range(len(days))) AS day_no,
        unnest(days) AS day,
        unnest(highs) AS high,
        unnest(sums) AS precip
    FROM arrays
)
WHERE day_no IS NOT NULL
