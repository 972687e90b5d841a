-- Each zone's color class, from interpolated breaks.
-- uses: map_figures
SELECT zcta, rate, (1 + len([break FOR break IN breaks IF break < rate - 1e-6]))::INTEGER AS rate_class
FROM (SELECT *, quantile_cont(rate, [0.2, 0.4, 0.6, 0.8]) OVER () AS breaks FROM map_figures)
