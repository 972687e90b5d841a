"""Ingestion jobs. Each runs on a warehouse seeded from the stored tables and returns the data it wrote."""

import logging
from collections.abc import Collection
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blottermap.execution import run_in_parallel
from blottermap.operators.changes import detect_case_changes
from blottermap.operators.relational import union_all
from blottermap.plans import history, offense_ingest
from blottermap.plans.dimension_ingest import ingest_dimensions
from blottermap.plans.layout import OFFENSES, ZONE_MART, imports_from_base
from blottermap.plans.mart_build import build_marts, update_zone_mart
from blottermap.plans.models import Models
from blottermap.plans.offense_runs import ValidatedRuns
from blottermap.plans.recovery_drill import run_recovery_drill
from blottermap.plans.refresh import refresh
from blottermap.queries.workspace import open_warehouse
from blottermap.sources.checks import DIMENSIONS, DownloadValidationError
from blottermap.sources.tables import ParquetTableSource, empty_table
from blottermap.storage.warehouse import Warehouse

RUN_OUTCOME_SCHEMA = """mode string, run_at timestamp, loaded boolean, missing_years string, bad_files bigint,
    deleted_rows bigint, appended_rows bigint, table_rows bigint"""

log = logging.getLogger(__name__)


def ingest_offenses_incremental(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    years: Collection[str] | None = None,
) -> DataFrame:
    """Overwrite the years covered by each valid download run and return the offense table."""
    warehouse = open_warehouse(spark, data_dir, root)
    offense_ingest.ingest_offenses(
        warehouse, warehouse.base.read("offense_files"), years
    )
    return warehouse.read(OFFENSES.name)


def ingest_offenses_full_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Overwrite the offense table with the latest valid download of each year and return it."""
    warehouse = open_warehouse(spark, data_dir, root)
    offense_ingest.ingest_offenses(
        warehouse, warehouse.base.read("offense_files"), full_refresh=True
    )
    return warehouse.read(OFFENSES.name)


def ingest_requested_years(
    spark: SparkSession, data_dir: str, years: Collection[str] = ("2025", "2026")
) -> DataFrame:
    """Return each run's load outcome when all ``years`` are required, in incremental and full refresh modes."""

    def load_runs(full_refresh: bool) -> DataFrame:
        return _load_runs_sequentially(
            open_warehouse(spark, data_dir), years, full_refresh
        )

    return union_all(run_in_parallel(spark, load_runs, [False, True]))


def upsert_cases(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert the downloads into the offense table by case and return the table."""
    warehouse = open_warehouse(spark, data_dir, root)
    offense_ingest.upsert_cases(warehouse, warehouse.base.read("offense_files"))
    return warehouse.read(OFFENSES.name)


def download_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cases that the latest valid download of each year would insert, delete or update."""
    tables = ParquetTableSource(spark, data_dir)
    runs = ValidatedRuns(tables.read("offense_files"))
    return detect_case_changes(
        tables.read("offenses"), runs.newest_records(), runs.newest_by_year
    )


def offense_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return every record with its validity periods across the stored table and the valid download runs."""
    warehouse = open_warehouse(spark, data_dir, root)
    history.extend_history(warehouse, warehouse.base.read("offense_files"))
    return warehouse.read(history.HISTORY.name)


def ingest_reference_incremental(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the four dimension tables incrementally and return their rows."""
    return _load_dimensions(open_warehouse(spark, data_dir, root), full_refresh=False)


def ingest_reference_full_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run a full refresh of the four dimension tables and return their rows."""
    return _load_dimensions(open_warehouse(spark, data_dir, root), full_refresh=True)


def refresh_end_to_end(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    full_refresh: bool = False,
) -> DataFrame:
    """Run the scheduled refresh and return the zone mart, or no rows if the dimension downloads fail validation."""
    warehouse = open_warehouse(spark, data_dir, root)
    try:
        refresh(warehouse, warehouse.base, full_refresh=full_refresh)
        mart = warehouse.read(ZONE_MART.name)
    except DownloadValidationError:
        mart = Models(warehouse).zone_mart().limit(0)
    return mart.drop("offense_rows")


def refresh_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each table after an interrupted refresh and again after its restart."""
    warehouse = open_warehouse(spark, data_dir)
    build_marts(warehouse)
    return run_recovery_drill(warehouse, warehouse.base)


def refresh_zone_mart_incremental(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the zone mart, reload offenses, update only the affected months and return the mart."""
    warehouse = open_warehouse(spark, data_dir, root)
    warehouse.commit(imports_from_base(warehouse, [OFFENSES.name]))
    build_marts(warehouse, [ZONE_MART])
    offense_ingest.ingest_offenses(warehouse, warehouse.base.read("offense_files"))
    update_zone_mart(warehouse)
    return warehouse.read(ZONE_MART.name).drop("offense_rows")


def _load_runs_sequentially(
    warehouse: Warehouse, years: Collection[str], full_refresh: bool
) -> DataFrame:
    """Load runs in chronological order and return each run's log entry with deleted, appended and total row counts."""
    files = warehouse.base.read("offense_files")
    outcomes = [empty_table(warehouse.spark, StructType.fromDDL(RUN_OUTCOME_SCHEMA))]
    old_count = warehouse.read(OFFENSES.name).count()
    for (run_micros,) in sorted(
        files.select(F.unix_micros("run_at")).distinct().collect()
    ):
        run_filter = f"run_at = timestamp_micros({run_micros})"
        with suppress(DownloadValidationError):
            offense_ingest.ingest_offenses(
                warehouse, files.filter(run_filter), years, full_refresh
            )
        new_count = warehouse.read(OFFENSES.name).count()
        appended = F.expr("if(loaded, record_count, 0)")
        counts = {
            "deleted_rows": old_count + appended - new_count,
            "appended_rows": appended,
            "table_rows": F.lit(new_count),
        }
        log_entry = warehouse.read(offense_ingest.JOURNAL.run_log.name).filter(
            run_filter
        )
        outcomes.append(log_entry.withColumns(counts).select(outcomes[0].columns))
        old_count = new_count
    return union_all(outcomes)


def _load_dimensions(warehouse: Warehouse, full_refresh: bool) -> DataFrame:
    """Load and union the four dimension tables, replacing geometries with vertex counts and flagging reloaded rows."""
    try:
        is_reloaded = (
            F.col("_loaded_at")
            == ingest_dimensions(warehouse, warehouse.base, full_refresh).loaded_at
        )
    except DownloadValidationError as error:
        log.error("No dimension table was changed: %s", error)
        is_reloaded = F.lit(False)
    df = union_all(
        warehouse.read(name).withColumn("table_name", F.lit(name))
        for name in DIMENSIONS
    )
    key_cols = ["table_name", "zcta", "acs_year", "obs_date"]
    vertex_count = F.array_size(F.flatten(F.flatten("geom")))
    measure_cols = df.drop(*key_cols, "geom", "_loaded_at").columns
    return df.select(
        *key_cols,
        vertex_count.alias("vertex_count"),
        *measure_cols,
        is_reloaded.alias("reloaded"),
    )
