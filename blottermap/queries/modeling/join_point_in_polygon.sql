-- Staged offenses with the zone that covers them.
-- uses: zoned_offenses
SELECT
    case_number, neighborhood, offense_category, offense_type, council_district, offense_count, open_data_lat,
    open_data_lon, occur_date, report_date, report_month_year, _loaded_at, zcta
FROM zoned_offenses
