"""Append-only streams of offense records."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from blottermap.operators.changes import record_digest
from blottermap.operators.staging import stage_offenses
from blottermap.plans.layout import OFFENSES
from blottermap.schemas import DOWNLOAD_TABLES, OFFENSE_FIELDS
from blottermap.sources.offense_csv import parse_offense_records, scan_offense_csv
from blottermap.sources.tables import empty_table
from blottermap.storage.warehouse import Change, Table, Warehouse
from blottermap.streaming.runner import start_stream

OFFENSE_LOG = Table("offense_log")
QUARANTINED_OFFENSE_FILES = Table("quarantined_offense_files")
DISTINCT_OFFENSES = replace(OFFENSES, name="distinct_offenses")


def log_offense_files(
    files: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append staged records from valid files to ``offense_log`` and quarantine invalid files."""

    def to_log_rows(records: DataFrame) -> DataFrame:
        return stage_offenses(records, keep=("file_name",)).drop("event_date")

    def build_changes(batch_df: DataFrame) -> list[Change]:
        records, invalid_files = scan_offense_csv(batch_df)
        return [
            OFFENSE_LOG.append(to_log_rows(records)),
            QUARANTINED_OFFENSE_FILES.append(invalid_files),
        ]

    empty_df = parse_offense_records(
        empty_table(warehouse.spark, DOWNLOAD_TABLES["offense_files"])
    )
    warehouse.create_if_missing(OFFENSE_LOG.name, to_log_rows(empty_df).schema)
    return start_stream(files, warehouse, OFFENSE_LOG.name, build_changes, every=every)


def pass_distinct_offenses(
    offenses: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Deduplicate raw records across loads and append each first occurrence to ``distinct_offenses``.

    Duplicates can arrive arbitrarily late, so the state store retains every record's digest indefinitely. Each batch
    looks up its digests in the state store and never reads the output table.
    """
    table = DISTINCT_OFFENSES
    deduplicated = (
        offenses.withColumn("digest", record_digest())
        .dropDuplicates(["digest"])
        .select(*OFFENSE_FIELDS)
    )
    warehouse.create_if_missing(table.name, deduplicated.schema)
    return start_stream(
        deduplicated,
        warehouse,
        table.name,
        lambda batch_df: [table.append(batch_df)],
        every=every,
    )
