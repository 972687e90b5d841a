-- Per raw label, the rows whose record came again in a later load, and what they add to the marts.
-- uses: parse_count, parse_coordinate, parse_us_date, point_covers
WITH marked AS (
    SELECT *, _loaded_at < max(_loaded_at) OVER (PARTITION BY record) AS is_piled
    FROM (SELECT *, list_value(*COLUMNS(* EXCLUDE (_loaded_at))) AS record FROM offenses)
)
SELECT
    report_month_year,
    count(*) AS row_count,
    count(*) FILTER (is_piled) AS piled_rows,
    count(DISTINCT record) FILTER (is_piled) AS piled_records,
    coalesce(sum(counted.parsed_value) FILTER (is_piled AND trim(report_month_year, ' ') != ''), 0)::BIGINT
        AS neighborhood_mart_excess,
    coalesce(sum(counted.parsed_value) FILTER (
        is_piled AND zcta IS NOT NULL AND coalesce(occurred.parsed_value, reported.parsed_value) IS NOT NULL
    ), 0)::BIGINT AS zone_mart_excess
FROM marked o
LEFT JOIN parse_count counted ON counted.raw_value = o.offense_count
LEFT JOIN parse_coordinate lat ON lat.raw_value = o.open_data_lat AND lat.column_name = 'open_data_lat'
LEFT JOIN parse_coordinate lon ON lon.raw_value = o.open_data_lon AND lon.column_name = 'open_data_lon'
LEFT JOIN parse_us_date occurred ON occurred.raw_value = o.occur_date AND occurred.column_name = 'occur_date'
LEFT JOIN parse_us_date reported ON reported.raw_value = o.report_date AND reported.column_name = 'report_date'
LEFT JOIN point_covers ON release = 'stored' AND x = lon.parsed_value AND y = lat.parsed_value
GROUP BY ALL
