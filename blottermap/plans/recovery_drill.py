"""Crash recovery drill: interrupt and restart the refresh on real storage to show what readers see in each phase."""

from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blottermap.functions.measures import offense_total
from blottermap.operators.relational import union_all
from blottermap.plans.mart_build import MONTHLY_MARTS
from blottermap.plans.refresh import refresh
from blottermap.schemas import RAW_TABLES
from blottermap.sources.checks import DownloadValidationError
from blottermap.sources.tables import TableSource
from blottermap.storage.scratch import checkpoint
from blottermap.storage.warehouse import Change, Warehouse


class SimulatedCrashError(RuntimeError):
    """The failure injected by the recovery drill."""


class CrashingWarehouse(Warehouse):
    """A warehouse that raises ``SimulatedCrashError`` after writing the data files of the ``stop_at`` table."""

    def __init__(self, warehouse: Warehouse, stop_at: str):
        super().__init__(warehouse.spark, warehouse.folder.path, warehouse.base)
        self.stop_at = stop_at

    def _write(self, change: Change) -> tuple[str, dict]:
        result = super()._write(change)
        if change.table.name == self.stop_at:
            raise SimulatedCrashError(
                f"stopped on purpose while writing {self.stop_at}"
            )
        return result


def run_recovery_drill(warehouse: Warehouse, downloads: TableSource) -> DataFrame:
    """Interrupt the dimension ingest, rerun the refresh, and return ``table_sizes`` after each ``phase``.

    The marts must already be built.
    """
    with suppress(SimulatedCrashError, DownloadValidationError):
        refresh(CrashingWarehouse(warehouse, stop_at="weather_daily"), downloads)
    sizes_after_crash = checkpoint(table_sizes(warehouse.reopen()))
    with suppress(DownloadValidationError):
        refresh(warehouse.reopen(), downloads)
    phases = {
        "stopped": sizes_after_crash,
        "restarted": table_sizes(warehouse.reopen()),
    }
    return union_all(
        sizes.select(F.lit(phase).alias("phase"), "*")
        for phase, sizes in phases.items()
    )


def table_sizes(warehouse: Warehouse) -> DataFrame:
    """Return the row count of each raw table and monthly mart, plus each mart's offense total."""
    totals = dict.fromkeys(RAW_TABLES, F.lit(None).cast("bigint"))
    totals |= {
        mart.name: F.coalesce(offense_total(), F.lit(0)) for mart in MONTHLY_MARTS
    }
    row_count = F.count("*").alias("row_count")
    return union_all(
        warehouse.read(name).select(
            F.lit(name).alias("table_name"), row_count, total.alias("total")
        )
        for name, total in totals.items()
    )
