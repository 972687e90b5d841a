-- The rows of the zone mart that the dashboard shows.
-- uses: mart_zone
SELECT * FROM mart_zone WHERE year(month_start) >= 2022
