-- The mean total of dry to wet months, by both precipitation figures.
-- uses: agg_monthly_series
WITH buckets(bucket, lowest) AS (
    VALUES
        ('Dry (0-50mm)', '-inf'::DOUBLE),
        ('Light (50-100mm)', 50),
        ('Moderate (100-200mm)', 100),
        ('Heavy (200+mm)', 200)
),
figures AS (
    SELECT
        total,
        unnest(['reference', 'monthly']) AS precip_mode,
        round(unnest([dashboard_precip_mm, monthly_precip_mm]), 9) AS mm
    FROM agg_monthly_series
)
SELECT precip_mode, bucket, count(*) AS month_count, round(avg(total))::BIGINT AS avg_offenses
FROM figures ASOF JOIN buckets ON mm >= lowest
GROUP BY precip_mode, bucket, lowest
ORDER BY precip_mode, lowest
