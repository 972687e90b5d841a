-- Daily totals against the 28 days before, with the days without offenses written out as zeros.
-- uses: parsed_offenses
WITH days AS (
    SELECT neighborhood, event_date, sum(amount)::BIGINT AS total
    FROM parsed_offenses
    WHERE neighborhood IS NOT NULL
    GROUP BY ALL
),
baselines AS (
    SELECT
        this.* EXCLUDE (back),
        avg(coalesce(past.total, 0)) AS baseline_mean,
        stddev_samp(coalesce(past.total, 0)) AS baseline_sd
    FROM (SELECT *, unnest(range(1, 29))::INTEGER AS back FROM days WHERE event_date >= DATE '2022-01-29') this
    LEFT JOIN days past ON past.neighborhood = this.neighborhood AND past.event_date = this.event_date - back
    GROUP BY ALL
)
SELECT *, (total - baseline_mean) / nullif(baseline_sd, 0) AS z_score FROM baselines
