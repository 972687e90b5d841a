-- The category chart of every filter set.
-- uses: selected_neighborhood_rows
SELECT filter_id, offense_category AS category, sum(offense_count)::BIGINT AS total
FROM selected_neighborhood_rows
WHERE category IS NOT NULL
GROUP BY ALL
