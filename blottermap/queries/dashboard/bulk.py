"""Dashboard queries evaluated in bulk for all requests in the ``filter_sets`` table."""

from pyspark.sql import DataFrame, SparkSession

from blottermap.execution import run_in_parallel
from blottermap.operators import filter_sets, filters
from blottermap.operators.bulk_charts import chart_summaries
from blottermap.plans.mart_build import DASHBOARD_TABLES, build_marts
from blottermap.plans.models import BuiltModels, Models
from blottermap.queries.workspace import open_warehouse
from blottermap.sources.tables import ParquetTableSource
from blottermap.storage.scratch import report

FILTER_DIMENSIONS = ("neighborhood", "offense_category")


def filtered_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly trend for each request. Invalid requests are reported to a scratch directory."""
    models, requests = _load_inputs(spark, data_dir)
    report(filter_sets.invalid_filter_sets(requests), "invalid-filter-sets")
    return filter_sets.filtered_trend(
        models.neighborhood_mart(FILTER_DIMENSIONS), requests
    )


def filtered_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals by category for each request."""
    models, requests = _load_inputs(spark, data_dir)
    return filter_sets.filtered_by_category(
        models.neighborhood_mart(FILTER_DIMENSIONS), requests
    )


def filtered_top_neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 neighborhoods for each request."""
    models, requests = _load_inputs(spark, data_dir)
    return filter_sets.filtered_top_neighborhoods(
        models.neighborhood_mart(FILTER_DIMENSIONS), requests
    )


def filtered_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals by hour of day for each request."""
    models, requests = _load_inputs(spark, data_dir)
    return filter_sets.filtered_by_hour(
        models.hourly_rollup(FILTER_DIMENSIONS), requests
    )


def filtered_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather correlation for each request."""
    models, requests = _load_inputs(spark, data_dir)
    return filter_sets.filtered_correlation(models.zone_totals_with_weather(), requests)


def filtered_weather_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals with temperature and precipitation for each request."""
    models, requests = _load_inputs(spark, data_dir)
    return filter_sets.filtered_weather_monthly(
        models.zone_totals_with_weather(), requests
    )


def serve_from_marts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the marts once, then compute each chart's row count and sum per request using only that build."""
    warehouse = open_warehouse(spark, data_dir, root)
    build_marts(warehouse, DASHBOARD_TABLES)
    models = BuiltModels(warehouse)
    requests = warehouse.read("filter_sets")
    report(filter_sets.invalid_filter_sets(requests), "invalid-filter-sets")
    table_readers = (
        models.neighborhood_mart,
        models.zone_mart,
        models.hourly_rollup,
        models.mapped_geometry,
    )
    return chart_summaries(
        *run_in_parallel(spark, lambda read: read(), table_readers), requests
    )


def filtered_zone_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the map's zone metrics for each request."""
    models, requests = _load_inputs(spark, data_dir)
    return filter_sets.filtered_zone_map(
        models.zone_totals_with_census(FILTER_DIMENSIONS), requests
    )


def filtered_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the census chart data for each request."""
    models, requests = _load_inputs(spark, data_dir)
    return filter_sets.filtered_demographics(
        models.zone_totals_with_census(FILTER_DIMENSIONS), requests
    )


def filter_report_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and offense total of the neighborhood mart rows matching each request."""
    models, requests = _load_inputs(spark, data_dir)
    return filter_sets.filtered_totals(
        models.neighborhood_mart(), requests, "report_month"
    )


def filter_zone_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and offense total of the zone mart rows matching each request."""
    models, requests = _load_inputs(spark, data_dir)
    return filter_sets.filtered_totals(
        filters.filter_zone_month(models.zone_totals()), requests, "month_start"
    )


def filter_hour_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and offense total of the hourly rollup rows matching each request."""
    models, requests = _load_inputs(spark, data_dir)
    return filter_sets.filtered_totals(models.hourly_rollup(), requests, "month_start")


def _load_inputs(spark: SparkSession, data_dir: str) -> tuple[Models, DataFrame]:
    tables = ParquetTableSource(spark, data_dir)
    return Models(tables), tables.read("filter_sets")
