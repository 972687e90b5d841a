-- The 15 top neighborhoods of every filter set.
-- uses: selected_neighborhood_rows
SELECT *, row_number() OVER (PARTITION BY filter_id ORDER BY total DESC, neighborhood)::INTEGER AS rank_no
FROM (SELECT filter_id, neighborhood, sum(offense_count)::BIGINT AS total FROM selected_neighborhood_rows GROUP BY ALL)
WHERE neighborhood IS NOT NULL
QUALIFY rank_no <= 15
