-- The numbered choices of the dashboard's filters.
-- uses: list_neighborhoods, list_categories, month_range
SELECT kind, row_number() OVER (PARTITION BY kind ORDER BY choice)::INTEGER AS sort_no, choice
FROM (
    SELECT 'neighborhood' AS kind, neighborhood AS choice FROM list_neighborhoods
    UNION ALL SELECT 'category', offense_category FROM list_categories
    UNION ALL SELECT 'min_month', min_month FROM month_range
    UNION ALL SELECT 'max_month', max_month FROM month_range
)
ORDER BY ALL
