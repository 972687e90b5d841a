"""Offense totals by month, category, neighborhood and hour, aggregated at the grain each query needs."""

from pyspark.sql import DataFrame, SparkSession

from blottermap.operators import trends
from blottermap.operators.filters import NO_FILTERS, Filters
from blottermap.plans import export
from blottermap.plans.layout import FILTER_CUBE
from blottermap.plans.models import Models
from blottermap.queries.workspace import open_warehouse
from blottermap.storage.scratch import new_scratch_path


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available values for the dashboard filters."""
    return trends.filter_options(
        _load_neighborhood_mart(spark, data_dir, "neighborhood", "offense_category")
    )


def list_neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the neighborhoods available as filter values."""
    return trends.list_neighborhoods(
        _load_neighborhood_mart(spark, data_dir, "neighborhood")
    )


def list_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the categories available as filter values."""
    return trends.list_categories(
        _load_neighborhood_mart(spark, data_dir, "offense_category")
    )


def month_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest report months."""
    return trends.month_range(_load_neighborhood_mart(spark, data_dir))


def trend(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the offense total per report month."""
    return trends.trend(
        _load_neighborhood_mart(spark, data_dir, *filters.grain()), filters
    )


def trend_kpis(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Compute the month-over-month and year-over-year change in the offense total."""
    return trends.trend_kpis(
        _load_neighborhood_mart(spark, data_dir, *filters.grain()), filters
    )


def by_category(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the offense total per category, in descending order."""
    return trends.by_category(
        _load_neighborhood_mart(spark, data_dir, *filters.grain("offense_category")),
        filters,
    )


def category_by_year(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the offense total per report year and category."""
    return trends.category_by_year(
        _load_neighborhood_mart(spark, data_dir, *filters.grain("offense_category")),
        filters,
    )


def top_neighborhoods(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the top 15 neighborhoods by offense total."""
    return trends.top_neighborhoods(
        _load_neighborhood_mart(spark, data_dir, *filters.grain("neighborhood")),
        filters,
    )


def neighborhood_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly change and trailing twelve-month total per neighborhood and category."""
    return trends.neighborhood_kpis(
        _load_neighborhood_mart(spark, data_dir, "neighborhood", "offense_category")
    )


def by_hour(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the offense total per hour of day."""
    return trends.by_hour(
        Models.from_folder(spark, data_dir).hourly_rollup(filters.grain()), filters
    )


def freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last load time, the latest month covered and the offense count."""
    return Models.from_folder(spark, data_dir).freshness()


def mart_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of the neighborhood mart and its alphabetically last label."""
    return trends.mart_summary(Models.from_folder(spark, data_dir).neighborhood_mart())


def filter_cube(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write and return the cube of offense totals over month, neighborhood and category."""
    warehouse = open_warehouse(spark, data_dir, root)
    cube = trends.filter_cube(
        Models(warehouse).neighborhood_mart(["neighborhood", "offense_category"])
    )
    warehouse.commit([FILTER_CUBE.replace(cube)])
    return warehouse.read(FILTER_CUBE.name)


def export_dashboard(
    spark: SparkSession,
    data_dir: str,
    filters: Filters = NO_FILTERS,
    path: str | None = None,
) -> DataFrame:
    """Build the marts, export each dashboard query result as a JSON document, and return a summary of the export."""
    path = path or new_scratch_path(spark, "dashboard")
    export.export_dashboard(open_warehouse(spark, data_dir), path, filters)
    return export.summarize_export(spark, path)


def _load_neighborhood_mart(
    spark: SparkSession, data_dir: str, *group_cols: str
) -> DataFrame:
    return Models.from_folder(spark, data_dir).neighborhood_mart(group_cols)
