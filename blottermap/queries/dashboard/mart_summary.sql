-- The size of the neighborhood mart and its alphabetically last label.
-- uses: mart_neighborhood, trend
SELECT (SELECT count(*) FROM mart_neighborhood) AS mart_rows, max(month_label) AS latest_report_month_year FROM trend
