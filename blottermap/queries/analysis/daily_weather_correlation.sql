-- Correlations of daily totals with the weather, with the days without offenses written out as zeros.
-- uses: zoned_offenses
WITH days AS (
    SELECT zcta, offense_category, obs_date, sum(amount) AS amount
    FROM zoned_offenses JOIN weather_daily ON obs_date = event_date
    WHERE zcta IS NOT NULL AND offense_category IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT *, unnest((SELECT list(obs_date) FROM weather_daily)) AS obs_date
    FROM (SELECT DISTINCT zcta, offense_category FROM days)
)
SELECT
    zcta, offense_category, sum(amount)::BIGINT AS total,
    nullif(corr(coalesce(amount, 0), temp_max_c), 'nan') AS r_temp,
    nullif(corr(coalesce(amount, 0), precip_mm), 'nan') AS r_precip
FROM calendar JOIN weather_daily USING (obs_date) LEFT JOIN days USING (zcta, offense_category, obs_date)
GROUP BY ALL
