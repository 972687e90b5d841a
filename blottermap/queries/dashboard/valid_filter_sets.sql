-- The valid filter sets, with null for every condition that is not set.
SELECT
    filter_id,
    try_cast(start_month || '-01' AS DATE) AS since,
    try_cast(end_month || '-01' AS DATE) AS until,
    nullif(neighborhood, '') AS wanted_neighborhood,
    nullif(category, '') AS wanted_category
FROM filter_sets
WHERE regexp_full_match(coalesce(start_month, ''), '([0-9]{4}-(0[1-9]|1[0-2]))?')
    AND regexp_full_match(coalesce(end_month, ''), '([0-9]{4}-(0[1-9]|1[0-2]))?')
