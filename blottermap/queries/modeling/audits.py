"""Data quality audits that show how the staging layer and the marts handle dirty data."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from blottermap.functions import parsing
from blottermap.operators import changes, quality
from blottermap.operators.staging import OFFENSE_PARSERS
from blottermap.operators.zoning import build_zone_grid
from blottermap.plans.layout import QUARANTINED_OFFENSES
from blottermap.plans.models import Models
from blottermap.queries.workspace import open_warehouse
from blottermap.sources.tables import ParquetTableSource


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw name and case number with its cleaned value."""
    return _audit_offense_columns(spark, data_dir, parsing.clean_text)


def parse_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw count with its parsed value."""
    return _audit_offense_columns(spark, data_dir, parsing.parse_count)


def parse_coordinate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw latitude and longitude with its parsed value in degrees."""
    return _audit_offense_columns(spark, data_dir, parsing.parse_coordinate)


def parse_us_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw date string with its parsed date."""
    return _audit_offense_columns(spark, data_dir, parsing.parse_us_date)


def parse_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw time string with its parsed hour."""
    return _audit_offense_columns(spark, data_dir, parsing.parse_hour)


def parse_month_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw report label with its parsed month."""
    return _audit_offense_columns(spark, data_dir, parsing.parse_month_label)


def offense_quality_profile(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Profile missing and unparseable values per load, and quarantine rows with unparseable values."""
    warehouse = open_warehouse(spark, data_dir, root)
    offenses = warehouse.read("offenses")
    warehouse.commit(
        [QUARANTINED_OFFENSES.replace(quality.find_unparseable_offenses(offenses))]
    )
    return quality.quality_profile(offenses, warehouse.read(QUARANTINED_OFFENSES.name))


def reconcile_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the differing totals of the trend, the map and the hourly chart."""
    return quality.reconcile_marts(Models.from_folder(spark, data_dir).zoned_offenses)


def piled_up_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per report label, the duplicate rows from yearly reloads and how much they inflate the marts."""
    models = Models.from_folder(spark, data_dir)
    return changes.summarize_reloaded_duplicates(models.raw_offenses, models.zone_grid)


def check_zone_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each zone's label point lies inside its own boundary."""
    models = Models.from_folder(spark, data_dir)
    return quality.check_zone_points(
        models.geometry, models.zone_points, build_zone_grid(models.geometry)
    )


def _audit_offense_columns(
    spark: SparkSession, data_dir: str, parse_fn: Callable[[Column], Column]
) -> DataFrame:
    columns = [
        name
        for name, parser in (OFFENSE_PARSERS | quality.PROFILED_COLUMNS).items()
        if parser is parse_fn
    ]
    return quality.audit_parser(
        ParquetTableSource(spark, data_dir).read("offenses"), columns, parse_fn
    )
