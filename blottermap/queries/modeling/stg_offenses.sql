-- Cleaned and typed offense rows.
-- uses: parsed_offenses
SELECT
    case_number, neighborhood, offense_category, offense_type, council_district, offense_count, open_data_lat,
    open_data_lon, occur_date, report_date, occur_time, report_month_year, _loaded_at
FROM parsed_offenses
