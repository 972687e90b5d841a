"""Statistics, estimates and models of offense totals."""

from pyspark.sql import DataFrame, SparkSession

from blottermap.operators import (
    category_rules,
    daily_series,
    estimates,
    forecast,
    nowcast,
    rate_model,
    report_lags,
    zone_profiles,
    zone_stats,
)
from blottermap.plans.models import Models


def daily_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each neighborhood's daily total against its trailing four-week baseline."""
    return daily_series.daily_anomaly_scores(
        Models.from_folder(spark, data_dir).offenses
    )


def daily_weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate daily totals with temperature and precipitation, per zone and category."""
    models = Models.from_folder(spark, data_dir)
    return daily_series.daily_weather_correlation(models.zoned_offenses, models.weather)


def weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress daily totals on temperature, precipitation and time, per neighborhood and category."""
    models = Models.from_folder(spark, data_dir)
    return daily_series.weather_regression(models.offenses, models.weather)


def report_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of report lag (days from occurrence to report), per category and report year."""
    return report_lags.lags_by_category_and_year(
        Models.from_folder(spark, data_dir).offenses
    )


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantiles of report lag (days from occurrence to report), per neighborhood."""
    return report_lags.lags_by_neighborhood(
        Models.from_folder(spark, data_dir).offenses
    )


def approx_distinct_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct case counts per neighborhood and month, including rollups."""
    return estimates.approx_distinct_cases(Models.from_folder(spark, data_dir).offenses)


def approx_top_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the addresses that account for at least 0.1% of all offense rows."""
    return estimates.frequent_addresses(
        Models.from_folder(spark, data_dir).raw_offenses
    )


def zone_rate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each zone's observed total with the total predicted from its population, poverty and income."""
    mart = Models.from_folder(spark, data_dir).zone_totals_with_census(["neighborhood"])
    return rate_model.zone_rate_model(zone_stats.demographics(mart))


def cluster_zone_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into five clusters by offense category distribution."""
    return zone_profiles.cluster_zone_profiles(
        Models.from_folder(spark, data_dir).zone_totals(["offense_category"])
    )


def forecast_neighborhood_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast a year of monthly totals per neighborhood and return them with the actuals."""
    mart = Models.from_folder(spark, data_dir).neighborhood_mart(["neighborhood"])
    return forecast.forecast_neighborhood_totals(mart)


def late_report_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's reported and nowcast totals for recent months, as of now and in twelve backtests."""
    return nowcast.late_report_nowcast(
        Models.from_folder(spark, data_dir).zoned_offenses
    )


def case_category_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find association rules, with their lift, for categories that co-occur in a case."""
    return category_rules.case_category_rules(
        Models.from_folder(spark, data_dir).offenses
    )
