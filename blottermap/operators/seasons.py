"""Seasonality and weather correlations of monthly offense totals. ``mart`` is the zone mart.

There are two precipitation metrics. The *monthly* metric is the actual precipitation. The *dashboard* metric sums
that value over the month's mart rows and divides by the distinct zone count, so it grows with the variety of offenses.
The charts have always used the dashboard metric, so it remains the default. Use ``precip`` to select the monthly one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blottermap.functions.measures import (
    SIGNIFICANT_DECIMALS,
    offense_total,
    pearson,
    round_half_away,
)
from blottermap.operators.filters import NO_FILTERS, Filters, filter_zone_month

DASHBOARD_PRECIP = "dashboard_precip_mm"
MONTHLY_PRECIP = "monthly_precip_mm"

# The ``precip_mode`` value for each metric in the output of ``precip_buckets``.
PRECIP_MODES = {DASHBOARD_PRECIP: "reference", MONTHLY_PRECIP: "monthly"}

# Precipitation buckets from dry to wet. Each edge is the inclusive lower bound of the next bucket, in mm.
BUCKET_LABELS = (
    "Dry (0-50mm)",
    "Light (50-100mm)",
    "Moderate (100-200mm)",
    "Heavy (200+mm)",
)
BUCKET_EDGES = (50, 100, 200)

MIN_MONTHS_TO_CORRELATE = 6


def monthly_series(df: DataFrame, *keys: str) -> DataFrame:
    """Aggregate mart rows into unrounded monthly totals, temperatures and precipitation metrics."""
    # Weather is constant within a month, so max() returns the value without adding rounding error.
    precip = F.max("month_total_precip_mm")
    return df.groupBy(*keys, "month_start").agg(
        offense_total().alias("total"),
        F.max("month_avg_high_temp_c").alias("high_c"),
        (precip * F.try_divide(F.count("*"), F.count_distinct("zcta"))).alias(
            DASHBOARD_PRECIP
        ),
        precip.alias(MONTHLY_PRECIP),
    )


def dashboard_series(mart: DataFrame, filters: Filters = NO_FILTERS) -> DataFrame:
    """Build the filtered monthly series shared by all weather charts in a request."""
    return monthly_series(filter_zone_month(mart, filters))


def weather_monthly(series: DataFrame, precip: str = DASHBOARD_PRECIP) -> DataFrame:
    """Return monthly totals and weather, ordered by month. Months without weather data are included."""
    return rounded_months(series, precip=precip).orderBy("month")


def rounded_months(
    series: DataFrame, *keys: str, precip: str = DASHBOARD_PRECIP
) -> DataFrame:
    return series.select(
        *keys,
        F.col("month_start").cast("string").alias("month"),
        "total",
        round_half_away(F.col("high_c"), 1).alias("avg_high_c"),
        round_half_away(F.col(precip), 1).alias("avg_precip_mm"),
    )


def seasonality(
    series: DataFrame, *keys: str, precip: str = DASHBOARD_PRECIP
) -> DataFrame:
    """Average offense totals and weather by calendar month."""
    return (
        series.groupBy(
            *keys,
            F.month("month_start").alias("month_num"),
            F.monthname("month_start").alias("month_name"),
        )
        .agg(
            round_half_away(F.avg("total"), 0).alias("avg_offenses"),
            round_half_away(F.avg("high_c"), 1).alias("avg_high_c"),
            round_half_away(F.avg(precip), 1).alias("avg_precip_mm"),
        )
        .orderBy("month_num")
    )


def correlation_points(series: DataFrame, precip: str = DASHBOARD_PRECIP) -> DataFrame:
    """Return ``weather_monthly`` for months with temperature data."""
    return weather_monthly(series.filter("high_c is not null"), precip)


def correlation(
    series: DataFrame, *keys: str, precip: str = DASHBOARD_PRECIP
) -> DataFrame:
    """Compute Pearson's r of the total with temperature and with precipitation, over months with temperature data."""
    return (
        series.filter("high_c is not null")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("months"),
            round_half_away(pearson(F.col("total"), F.col("high_c")), 3).alias(
                "r_temp"
            ),
            round_half_away(pearson(F.col("total"), F.col(precip)), 3).alias(
                "r_precip"
            ),
        )
    )


def precip_points(series: DataFrame, precip: str = DASHBOARD_PRECIP) -> DataFrame:
    """Return the total and precipitation for months with precipitation data."""
    points = weather_monthly(series.filter(F.col(precip).isNotNull()), precip)
    return points.selectExpr("month", "total", "avg_precip_mm as precip_mm")


def precip_correlation(
    series: DataFrame, *keys: str, precip: str = DASHBOARD_PRECIP
) -> DataFrame:
    """Compute Pearson's r of the total with precipitation. Unlike in ``correlation``, temperature may be null."""
    return series.groupBy(*keys).agg(
        round_half_away(pearson(F.col("total"), F.col(precip)), 3).alias("r_precip")
    )


def precip_buckets(series: DataFrame, *keys: str) -> DataFrame:
    """Average monthly totals by precipitation bucket for both precipitation metrics."""
    modes = list(PRECIP_MODES.values())
    unpivoted_df = series.withColumnsRenamed(PRECIP_MODES).unpivot(
        [*keys, "total"], modes, "precip_mode", "mm"
    )
    bucket_no = sum(
        (F.round("mm", SIGNIFICANT_DECIMALS) >= edge).cast("int")
        for edge in BUCKET_EDGES
    )
    return (
        unpivoted_df.filter("mm is not null")
        .withColumn("bucket_no", bucket_no)
        .groupBy(
            *keys,
            "precip_mode",
            "bucket_no",
            F.get(F.lit(list(BUCKET_LABELS)), "bucket_no").alias("bucket"),
        )
        .agg(
            F.count("*").alias("month_count"),
            round_half_away(F.avg("total"), 0).alias("avg_offenses"),
        )
        .orderBy("precip_mode", "bucket_no")
        .drop("bucket_no")
    )


def precip_by_category(
    mart: DataFrame,
    filters: Filters = NO_FILTERS,
    precip: str = DASHBOARD_PRECIP,
    min_months: int = MIN_MONTHS_TO_CORRELATE,
) -> DataFrame:
    """Rank categories by the correlation of monthly totals with precipitation. Missing months are not zero-filled."""
    filtered_df = filter_zone_month(mart, filters).dropna(
        subset=["offense_category", "month_total_precip_mm"]
    )
    return category_correlations(
        monthly_series(filtered_df, "offense_category"),
        precip=precip,
        min_months=min_months,
    )


def category_correlations(
    series: DataFrame,
    *keys: str,
    precip: str = DASHBOARD_PRECIP,
    min_months: int = MIN_MONTHS_TO_CORRELATE
) -> DataFrame:
    """Compute ``precip_by_category`` from a per-category monthly series."""
    return (
        series.dropna(subset=precip)
        .groupBy(*keys, F.col("offense_category").alias("category"))
        .agg(
            pearson(F.col("total"), F.col(precip)).alias("r"),
            F.count("*").alias("months"),
            round_half_away(F.avg("total"), 0).alias("avg_offenses"),
        )
        .filter(F.col("months") >= min_months)
        .orderBy(F.desc_nulls_last("r"), "category")
        .select(
            *keys,
            "category",
            round_half_away(F.col("r"), 3).alias("r_precip"),
            "months",
            "avg_offenses",
        )
    )


def heatmap(mart: DataFrame, filters: Filters = NO_FILTERS) -> DataFrame:
    """Return ``heatmap_cells`` for the filtered mart, ordered by month and category."""
    return heatmap_cells(filter_zone_month(mart, filters)).orderBy(
        "month_num", "category"
    )


def heatmap_cells(df: DataFrame, *keys: str) -> DataFrame:
    """Average each category's total by calendar month, over the years with data for that month."""
    return (
        df.filter("offense_category is not null")
        .groupBy(
            *keys,
            F.month("month_start").alias("month_num"),
            F.col("offense_category").alias("category"),
        )
        .agg(
            round_half_away(
                offense_total() / F.size(F.collect_set("month_start")), 1
            ).alias("avg_total")
        )
    )
