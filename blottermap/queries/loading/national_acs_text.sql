-- The rows of all accepted census responses, as text.
-- uses: accepted_acs_files
SELECT
    file_name, cells[zone_position] AS zcta, acs_year, cells[2] AS population, cells[3] AS poverty_universe,
    cells[4] AS poverty_count, cells[5] AS median_household_income
FROM (
    SELECT
        file_name,
        acs_year,
        list_position(lines[1], 'zip code tabulation area') AS zone_position,
        unnest(lines[2:]) AS cells
    FROM accepted_acs_files
)
WHERE zone_position > 0
