"""Ingest downloaded offense files. The net effect of all pending runs is written in one pass and one commit.

If ``years`` is given, files for other years are ignored, a run must contain every requested year, and the load raises
``DownloadValidationError`` if the latest run could not be loaded.
"""

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blottermap.operators import changes
from blottermap.plans.layout import CASELESS_RECORDS, OFFENSES, imports_from_base
from blottermap.plans.offense_runs import (
    Journal,
    OffenseLoadResult,
    PendingLoad,
    lookup_run_for_year,
)
from blottermap.storage.scratch import write_scratch_table
from blottermap.storage.warehouse import Warehouse

JOURNAL = Journal("offense", takes_late_files=True)


def ingest_offenses(
    warehouse: Warehouse,
    files_df: DataFrame,
    years: Collection[str] | None = None,
    full_refresh: bool = False,
) -> OffenseLoadResult:
    """Overwrite the reloaded report years, or the whole table if ``full_refresh`` is set.

    A run deletes the rows whose raw label ends in one of its years, then appends all its records regardless of
    label. Rows with other labels are never deleted, so duplicates accumulate; ``upsert_cases`` avoids this.
    A late-arriving file is appended as if it had been loaded with the rest of its run.
    """
    load = PendingLoad(warehouse, JOURNAL, files_df, years, full_refresh)
    if not load.runs.sound:
        return load.commit(imports_from_base(warehouse, [OFFENSES.name]))
    if full_refresh:
        return load.commit([OFFENSES.replace(load.runs.newest_records())])
    is_superseded = F.unix_micros("_loaded_at") < lookup_run_for_year(
        OFFENSES.partition(), load.loaded | load.replaced
    )
    return load.commit(
        [
            OFFENSES.replace_partitions(
                load.replaced, load.records().filter(~is_superseded)
            )
        ]
    )


def upsert_cases(
    warehouse: Warehouse, files_df: DataFrame, years: Collection[str] | None = None
) -> OffenseLoadResult:
    """Upsert by case number, replacing all rows of each case. Records without one go to ``caseless_records``.

    Only partitions that contain a downloaded case are shuffled and rewritten. A file that arrives after its run was
    loaded is rejected, since it may contain only part of a case.
    """
    load = PendingLoad(
        warehouse, replace(JOURNAL, takes_late_files=False), files_df, years
    )
    if not load.runs.sound:
        return load.commit(imports_from_base(warehouse, [OFFENSES.name]))

    records_df = write_scratch_table(load.records(), "records")
    latest_loads_df = changes.latest_case_loads(records_df)
    existing_df = warehouse.read(OFFENSES.name)
    # The latest run cannot be superseded, so its records skip the join.
    is_latest_run = F.unix_micros("_loaded_at") == load.runs.sound[-1].at
    has_case_key = changes.case_key().isNotNull()
    earlier_runs_df = records_df.filter(~is_latest_run)
    key_profile = changes.profile_case_keys(existing_df, earlier_runs_df)
    affected_partitions = OFFENSES.partitions_of(
        changes.get_rows_to_replace(existing_df, latest_loads_df, key_profile)
    )
    if warehouse.stores(OFFENSES.name):
        affected_df = warehouse.read_partitions(OFFENSES.name, affected_partitions)
    else:
        affected_df = existing_df.filter(OFFENSES.in_partitions(affected_partitions))

    merged_df = changes.merge_cases(
        affected_df, earlier_runs_df, latest_loads_df, key_profile
    )
    write = OFFENSES.replace_partitions(
        affected_partitions,
        merged_df.unionByName(records_df.filter(is_latest_run & has_case_key)),
    )
    return load.commit(
        [write, CASELESS_RECORDS.append(records_df.filter(~has_case_key))]
    )
