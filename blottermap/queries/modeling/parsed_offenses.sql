-- Every offense row with all values that can be read from it.
-- uses: parse_count, parse_coordinate, parse_us_date, parse_hour, parse_month_label
SELECT
    nullif(trim(COLUMNS([
        'address', 'case_number', 'neighborhood', 'offense_category', 'offense_type', 'council_district',
        'occur_time', 'report_month_year'
    ]), ' '), ''),
    counted.parsed_value AS offense_count,
    coalesce(counted.parsed_value, 0) AS amount,
    lat.parsed_value AS open_data_lat,
    lon.parsed_value AS open_data_lon,
    occurred.parsed_value AS occur_date,
    reported.parsed_value AS report_date,
    coalesce(occurred.parsed_value, reported.parsed_value) AS event_date,
    clock.parsed_value AS occur_hour,
    label.parsed_value AS report_month,
    _loaded_at
FROM offenses o
LEFT JOIN parse_count counted ON counted.raw_value = o.offense_count
LEFT JOIN parse_coordinate lat ON lat.raw_value = o.open_data_lat AND lat.column_name = 'open_data_lat'
LEFT JOIN parse_coordinate lon ON lon.raw_value = o.open_data_lon AND lon.column_name = 'open_data_lon'
LEFT JOIN parse_us_date occurred ON occurred.raw_value = o.occur_date AND occurred.column_name = 'occur_date'
LEFT JOIN parse_us_date reported ON reported.raw_value = o.report_date AND reported.column_name = 'report_date'
LEFT JOIN parse_hour clock ON clock.raw_value = o.occur_time
LEFT JOIN parse_month_label label ON label.raw_value = o.report_month_year
