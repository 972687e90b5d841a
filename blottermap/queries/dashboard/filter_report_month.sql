-- What each filter set selects from the neighborhood mart.
-- uses: selected_neighborhood_rows
SELECT filter_id, count(offense_count) AS mart_rows, coalesce(sum(offense_count), 0)::BIGINT AS total
FROM selected_neighborhood_rows
GROUP BY ALL
