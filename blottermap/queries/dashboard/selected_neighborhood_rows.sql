-- Every valid filter set with the rows of the neighborhood mart that it selects, or with one row of nulls.
-- uses: valid_filter_sets, mart_neighborhood
SELECT filter_id, mart.*
FROM valid_filter_sets LEFT JOIN mart_neighborhood mart
    ON (since IS NULL OR report_month >= since)
    AND (until IS NULL OR report_month <= until)
    AND (wanted_neighborhood IS NULL OR neighborhood = wanted_neighborhood)
    AND (wanted_category IS NULL OR offense_category = wanted_category)
