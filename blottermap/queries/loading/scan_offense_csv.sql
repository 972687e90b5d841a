-- The records of all sound offense files.
-- uses: check_offense_files
SELECT
    file_name, file_year, v[1] AS address, v[2] AS case_number, v[3] AS council_district, v[4] AS crime_against,
    v[5] AS custom_crime_against, v[6] AS custom_crime_category, v[7] AS neighborhood, v[8] AS occur_date,
    v[9] AS occur_time, v[10] AS offense_category, v[11] AS offense_count, v[12] AS offense_type,
    v[13] AS open_data_lat, v[14] AS open_data_lon, v[15] AS open_data_x, v[16] AS open_data_y,
    v[17] AS report_date, v[18] AS report_month_year, run_at AS _loaded_at
FROM (
    SELECT *, [if(field LIKE '"%"', replace(field[2:-2], '""', '"'), nullif(field, '')) FOR field IN fields] AS v
    FROM csv_records JOIN check_offense_files USING (file_name)
    WHERE ok
)
