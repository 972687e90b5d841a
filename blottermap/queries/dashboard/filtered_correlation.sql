-- The weather correlation of every filter set.
-- uses: selected_zone_rows
WITH zones AS (
    SELECT
        filter_id,
        month_start,
        month_avg_high_temp_c AS high_c,
        zcta,
        sum(offense_count) AS total,
        sum(month_total_precip_mm) AS mm
    FROM selected_zone_rows
    GROUP BY ALL
),
months AS (SELECT filter_id, month_start, high_c, sum(total) AS total, round(avg(mm), 10) AS mm FROM zones GROUP BY ALL)
SELECT
    filter_id,
    count(high_c) AS months,
    round(try_cast(corr(total, high_c) AS DECIMAL(38, 9)), 3)::DOUBLE AS r_temp,
    round(try_cast(corr(total, mm) FILTER (high_c IS NOT NULL) AS DECIMAL(38, 9)), 3)::DOUBLE AS r_precip
FROM months
GROUP BY ALL
