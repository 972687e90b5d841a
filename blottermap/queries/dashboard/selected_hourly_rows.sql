-- Every valid filter set with the rows of the hourly rollup that it selects, or with one row of nulls.
-- uses: valid_filter_sets, agg_offense_by_hour
SELECT filter_id, mart.*
FROM valid_filter_sets LEFT JOIN agg_offense_by_hour mart
    ON month_start BETWEEN coalesce(since, '-infinity') AND coalesce(until, 'infinity')
    AND (wanted_neighborhood IS NULL OR neighborhood = wanted_neighborhood)
    AND (wanted_category IS NULL OR offense_category = wanted_category)
