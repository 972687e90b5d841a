-- Each incident's latest predecessor, by comparing it with all incidents of the 14 days before.
-- uses: parsed_offenses
WITH incidents AS (
    SELECT DISTINCT case_number, offense_category, occur_date, open_data_lat, open_data_lon
    FROM parsed_offenses
    WHERE case_number IS NOT NULL AND offense_category IS NOT NULL AND occur_date IS NOT NULL
        AND abs(open_data_lat) <= 90 AND abs(open_data_lon) <= 180
),
found AS (
    SELECT
        a.* EXCLUDE (days),
        min(days) AS days_since,
        bool_or(a.open_data_lat = b.open_data_lat AND a.open_data_lon = b.open_data_lon) AS same_point
    FROM (SELECT *, unnest(range(1, 15))::INTEGER AS days FROM incidents) a
    JOIN incidents b ON a.offense_category = b.offense_category AND a.occur_date - days = b.occur_date
    WHERE a.case_number <> b.case_number
        AND abs(a.open_data_lat - b.open_data_lat) < 0.01
        AND 2 * 6371008.8 * asin(least(1, sqrt(
        sin(radians(a.open_data_lat - b.open_data_lat) / 2) ^ 2
        + cos(radians(a.open_data_lat)) * cos(radians(b.open_data_lat))
            * sin(radians(a.open_data_lon - b.open_data_lon) / 2) ^ 2
    ))) <= 200
    GROUP BY ALL
)
SELECT * REPLACE (coalesce(same_point, false) AS same_point) FROM incidents NATURAL LEFT JOIN found
