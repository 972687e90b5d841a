-- Weather per month.
SELECT
    make_date(year(obs_date), month(obs_date), 1) AS month_start,
    favg(temp_max_c) AS avg_temp_max_c,
    fsum(precip_mm) AS total_precip_mm
FROM weather_daily
GROUP BY ALL
