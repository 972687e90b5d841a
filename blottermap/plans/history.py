"""SCD Type 2 history of the published offense records, for reproducing earlier results.

A *record* is a distinct combination of raw field values. ``offense_history`` has one row per record and contiguous
period in which its number of ``copies`` was constant, from ``valid_from`` until ``valid_to``. A null ``valid_from``
marks the initial snapshot, and a null ``valid_to`` marks a current row.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blottermap.functions.parsing import label_year
from blottermap.operators.relational import union_all
from blottermap.plans.layout import OFFENSES
from blottermap.plans.offense_runs import (
    Journal,
    OffenseLoadResult,
    PendingLoad,
    RunValidation,
)
from blottermap.schemas import OFFENSE_FIELDS
from blottermap.storage.scratch import write_scratch_table
from blottermap.storage.warehouse import Table, Warehouse


def _year() -> Column:
    return label_year(F.trim("report_month_year"))


# Current rows are partitioned by year, so a run rewrites only the years it restates. Expired rows are append-only.
HISTORY = Table(
    "offense_history",
    "shelf",
    lambda: F.when(F.col("valid_to").isNull(), _year()).otherwise("ended"),
)
JOURNAL = Journal("history", in_time_order=True)


def extend_history(warehouse: Warehouse, files_df: DataFrame) -> OffenseLoadResult:
    """Apply valid runs that are newer than the history, initializing it from the offense table if needed.

    A run restates the records it contains and all records whose trimmed label ends in one of its years.
    """
    load = PendingLoad(warehouse, JOURNAL, files_df)
    history_exists = warehouse.stores(HISTORY.name)
    if history_exists and not load.runs.sound:
        return load.commit([])

    records_df = write_scratch_table(load.records(), "records")
    if not history_exists:
        offenses_df = warehouse.read(OFFENSES.name)
        initial_df = offenses_df.selectExpr(
            *OFFENSE_FIELDS, "1L as copies", "timestamp(null) as valid_from"
        )
        return load.commit(
            [
                HISTORY.replace(
                    _build_validity_periods(initial_df, records_df, load.runs.sound)
                )
            ]
        )
    affected_years = {
        *load.runs.newest_by_year,
        *(row[0] for row in records_df.select(_year()).distinct().collect()),
    }
    current_df = warehouse.read_partitions(HISTORY.name, affected_years)
    return load.commit(
        [
            HISTORY.replace_partitions(
                affected_years,
                _build_validity_periods(current_df, records_df, load.runs.sound),
            )
        ]
    )


def offenses_as_of(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Return the raw records at a point in time, preserving duplicates. A run at exactly ``as_of`` is included."""
    has_started = F.col("valid_from").isNull() | (F.col("valid_from") <= as_of)
    not_expired = F.col("valid_to").isNull() | (F.col("valid_to") > as_of)
    snapshot_df = warehouse.read(HISTORY.name).filter(has_started & not_expired)
    return snapshot_df.select(
        *OFFENSE_FIELDS, F.explode(F.sequence(F.lit(1), "copies"))
    ).select(*OFFENSE_FIELDS)


def _build_validity_periods(
    current_df: DataFrame, records_df: DataFrame, runs: list[RunValidation]
) -> DataFrame:
    """Build the rows that replace ``current_df``. One shuffle counts each record in all runs; the rest is row-wise."""
    run_counts = [
        F.count_if(F.unix_micros("_loaded_at") == run.at).alias(f"held_{i}")
        for i, run in enumerate(runs)
    ]
    counts = union_all([current_df, records_df]).groupBy(*OFFENSE_FIELDS)
    counts = counts.agg(
        F.sum("copies").alias("copies"),
        F.max("valid_from").alias("valid_from"),
        *run_counts,
    )

    def build_version(run_index: int, run: RunValidation) -> Column:
        copy_count = F.col(f"held_{run_index}")
        version = F.struct(
            copy_count.alias("copies"),
            F.timestamp_micros(F.lit(run.at)).alias("valid_from"),
        )
        return F.when((copy_count > 0) | _year().isin(list(run.years)), version)

    initial_version = F.expr("struct(coalesce(copies, 0L) as copies, valid_from)")
    versions = F.array_compact(
        F.array(initial_version, *(build_version(i, run) for i, run in enumerate(runs)))
    )
    return (
        counts.withColumn("stated", versions)
        .withColumn(
            "changes",
            F.expr(
                "filter(stated, (each, n) -> n = 0 or each.copies != stated[n - 1].copies)"
            ),
        )
        .select(
            *OFFENSE_FIELDS, "changes", F.posexplode("changes").alias("n", "period")
        )
        .filter("period.copies > 0")
        .selectExpr(
            *OFFENSE_FIELDS, "period.*", "get(changes, n + 1).valid_from as valid_to"
        )
    )
