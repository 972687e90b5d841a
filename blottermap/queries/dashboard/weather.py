"""Queries relating offense totals to seasonality and weather."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blottermap.functions.measures import pearson
from blottermap.operators import seasons
from blottermap.operators.filters import NO_FILTERS, Filters, filter_zone_month
from blottermap.plans.models import Models


def agg_monthly_series(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the unrounded monthly series used by the weather charts, with both precipitation metrics."""
    return seasons.dashboard_series(
        Models.from_folder(spark, data_dir).zone_totals_with_weather(), filters
    )


def weather_monthly(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return each month's offense total, temperature and precipitation."""
    return seasons.weather_monthly(agg_monthly_series(spark, data_dir, filters))


def seasonality(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the average offense total and weather per calendar month."""
    return seasons.seasonality(agg_monthly_series(spark, data_dir, filters))


def correlation_points(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return scatter plot points of monthly total against weather, for months with temperature data."""
    return seasons.correlation_points(agg_monthly_series(spark, data_dir, filters))


def correlation(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Compute the Pearson correlation of monthly totals with temperature and with precipitation."""
    return seasons.correlation(agg_monthly_series(spark, data_dir, filters)).drop(
        "months"
    )


def precip_points(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return scatter plot points of monthly total against precipitation."""
    return seasons.precip_points(agg_monthly_series(spark, data_dir, filters))


def precip_buckets(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the mean monthly total per precipitation bucket: dry, light, moderate and heavy."""
    return seasons.precip_buckets(agg_monthly_series(spark, data_dir, filters))


def precip_correlation(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Compute the Pearson correlation of monthly totals with precipitation, over all months with non-null values."""
    return seasons.precip_correlation(agg_monthly_series(spark, data_dir, filters))


def precip_by_category(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Measure how each category's total varies with precipitation."""
    return seasons.precip_by_category(
        Models.from_folder(spark, data_dir).zone_totals_with_weather(), filters
    )


def agg_pearson(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Compute each zone's unrounded Pearson correlation of monthly totals with temperature and actual precipitation."""
    zone_totals = filter_zone_month(
        Models.from_folder(spark, data_dir).zone_totals_with_weather(), filters
    )
    total = F.col("total")
    return (
        seasons.monthly_series(zone_totals, "zcta")
        .groupBy("zcta")
        .agg(
            pearson(total, F.col("high_c")).alias("r_temp"),
            pearson(total, F.col(seasons.MONTHLY_PRECIP)).alias("r_precip"),
        )
    )


def heatmap(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the mean offense total per calendar month and category."""
    totals = Models.from_folder(spark, data_dir).zone_totals(
        filters.grain("offense_category")
    )
    return seasons.heatmap(totals, filters)
