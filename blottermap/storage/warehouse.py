"""Parquet tables with atomic multi-table commits.

Spark's overwrite mode deletes before it writes and cannot span tables. Instead, each write goes to a new directory,
and a small manifest in ``_commits`` then lists the directories that make up each table. Readers see the previous
snapshot until the manifest exists, so a job can safely stop at any point. Nothing is ever deleted:
``unreferenced_folders`` lists cleanup candidates for a retention job.

    <root>/_commits/000000000007.json
    <root>/<table>/_write=<id>/[<partition column>=<value>/]part-*.parquet
"""

import json
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blottermap.execution import run_in_parallel, repartition_if_small
from blottermap.schemas import RAW_TABLES
from blottermap.sources.tables import TableSource, empty_table
from blottermap.storage.files import HadoopDirectory

COMMIT_LOG_DIR = "_commits"
WRITE_PREFIX = "_write="
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class ConcurrentWriteError(RuntimeError):
    """Raised when another job modified one of the same tables first. Nothing was committed."""


@dataclass(frozen=True)
class Table:
    """A table's name and partitioning. ``derive`` computes a partition column that is not in the table's schema."""

    name: str
    partition_by: str | None = None
    derive: Callable[[], Column] | None = None

    def partition(self) -> Column:
        return self.derive() if self.derive else F.col(self.partition_by)

    def partitions_of(self, df: DataFrame) -> list:
        """Return the distinct partition values in ``df``."""
        return [row[0] for row in df.select(self.partition()).distinct().collect()]

    def in_partitions(self, partitions: Collection) -> Column:
        """Return a predicate matching rows in ``partitions``, which may include None."""
        partition_value = F.coalesce(
            self.partition().cast("string"), F.lit(NULL_PARTITION)
        )
        return partition_value.isin(sorted(_format_partition_values(partitions)))

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` so that each small partition is written as one file, while large ones are still split."""
        if not self.partition_by:
            return df
        with_partition_col = df.withColumn(self.partition_by, self.partition())
        return with_partition_col.hint("rebalance", self.partition_by).select(
            df.columns
        )

    def replace(self, df: DataFrame) -> "Change":
        return Change(self, df, dropped=None)

    def append(self, df: DataFrame) -> "Change":
        return Change(self, df, dropped=())

    def replace_partitions(self, partitions: Collection, df: DataFrame) -> "Change":
        """Return a change that drops ``partitions`` and appends ``df``, which may have rows in other partitions."""
        return Change(self, df, dropped=partitions)


@dataclass(frozen=True)
class Change:
    """A pending write to one table. ``dropped`` lists the partitions to drop, or is None for a full overwrite."""

    table: Table
    rows: DataFrame
    dropped: Collection | None


class Warehouse:
    """A consistent snapshot of the tables under ``root``. Defaults to the latest and advances on its own commits.

    Tables that have never been written to the warehouse are read from ``base``, which is read-only.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base: TableSource | None = None,
        version: int | None = None,
    ):
        self.spark = spark
        self.base = base
        self.folder = HadoopDirectory(spark, root)
        self.version = self._newest_version() if version is None else version
        self._state = self._load(self.version)

    @property
    def marks(self) -> dict[str, Any]:
        """Job progress markers, committed atomically with the data."""
        return self._state["marks"]

    def reopen(self, version: int | None = None) -> "Warehouse":
        """Open the latest snapshot, or the one at ``version`` if given."""
        return Warehouse(self.spark, self.folder.path, self.base, version)

    def stores(self, name: str) -> bool:
        """Return whether the table exists in the warehouse itself, ignoring ``base``."""
        return name in self._state["tables"]

    def has(self, name: str) -> bool:
        return self.stores(name) or (self.base is not None and self.base.has(name))

    def read(self, name: str) -> DataFrame:
        """Read a full table. A raw table that has never been loaded is returned as an empty DataFrame."""
        if self.stores(name):
            return self.read_folders(name, self.folders(name))
        if self.has(name):
            return self.base.read(name)
        if name in RAW_TABLES:
            return empty_table(self.spark, RAW_TABLES[name])
        raise LookupError(f"No table {name} in {self.folder.path}")

    def read_partitions(self, name: str, partitions: Collection) -> DataFrame:
        """Read the given partitions of a stored table without listing files in other partitions."""
        requested = _format_partition_values(partitions)
        return self.read_folders(
            name,
            [
                folder
                for folder in self.folders(name)
                if _parse_partition_value(folder) in requested
            ],
        )

    def folders(self, name: str) -> list[str] | None:
        """Return the table's immutable data directories, or None if it is not stored in the warehouse."""
        return self._state["tables"].get(name, {}).get("folders")

    def read_folders(self, name: str, folders: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(self._state["tables"][name]["schema"])
        table_path = self.folder.path_of(name)
        paths = [f"{table_path}/{folder}" for folder in folders]
        if not paths:
            return empty_table(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", table_path)
            .parquet(*paths)
            .select(*schema.names)
        )

    def create_if_missing(
        self, name: str, schema: StructType, marks: dict[str, Any] | None = None
    ) -> None:
        """Create an empty table if it does not exist, so that it can be read before the first write."""
        if not self.has(name):
            self._publish(
                {name: {"schema": schema.jsonValue(), "folders": []}}, marks or {}
            )

    def commit(
        self, changes: Iterable[Change], marks: dict[str, Any] | None = None
    ) -> None:
        """Write all changes, then commit them atomically with ``marks``."""
        self._publish(
            dict(run_in_parallel(self.spark, self._write, changes)), marks or {}
        )

    def unreferenced_folders(self) -> list[str]:
        """List paths of superseded and uncommitted writes. Running jobs and older snapshots may still use them."""
        unreferenced = []
        for name in self.folder.names():
            referenced = set(self.folders(name) or ())
            for write_dir in self.folder.names(name):
                if write_dir.startswith(WRITE_PREFIX) and write_dir not in referenced:
                    partition_dirs = self._partition_folders(name, write_dir)
                    unused_dirs = (
                        [d for d in partition_dirs if d not in referenced]
                        if referenced.intersection(partition_dirs)
                        else [write_dir]
                    )
                    unreferenced += [
                        self.folder.path_of(f"{name}/{folder}")
                        for folder in unused_dirs
                    ]
        return unreferenced

    def _write(self, change: Change) -> tuple[str, dict]:
        table = change.table
        df = change.rows
        retained_dirs = []
        if change.dropped is not None:
            dropped = _format_partition_values(change.dropped)
            if self.stores(table.name):
                retained_dirs = [
                    folder
                    for folder in self.folders(table.name)
                    if _parse_partition_value(folder) not in dropped
                ]
            elif self.has(table.name):
                df = self._base_rows_outside(table, dropped).unionByName(df)

        write_dir = f"{WRITE_PREFIX}w{uuid4().hex}"
        path = self.folder.path_of(f"{table.name}/{write_dir}")
        if table.partition_by:
            df.withColumn(table.partition_by, table.partition()).write.partitionBy(
                table.partition_by
            ).parquet(path)
            new_dirs = self._partition_folders(table.name, write_dir)
        else:
            df.write.parquet(path)
            new_dirs = [write_dir]
        return table.name, {
            "schema": df.schema.jsonValue(),
            "folders": retained_dirs + new_dirs,
        }

    def _base_rows_outside(
        self, table: Table, dropped_partitions: set[str]
    ) -> DataFrame:
        base_df = self.base.read(table.name)
        if not dropped_partitions:
            return base_df
        return repartition_if_small(
            base_df.filter(~table.in_partitions(dropped_partitions))
        )

    def _partition_folders(self, name: str, write_dir: str) -> list[str]:
        return [
            f"{write_dir}/{entry}"
            for entry in self.folder.names(f"{name}/{write_dir}")
            if "=" in entry
        ]

    def _publish(self, tables: dict[str, dict], marks: dict[str, Any]) -> None:
        """Commit the next version with optimistic concurrency, rebasing onto concurrent commits to other tables."""
        version, manifest = self.version, self._state
        while True:
            new_manifest = {
                "tables": manifest["tables"] | tables,
                "marks": manifest["marks"] | marks,
            }
            temp_path = f"{COMMIT_LOG_DIR}/{uuid4().hex}.draft"
            self.folder.write_text(temp_path, json.dumps(new_manifest))
            if self.folder.rename_if_free(temp_path, _commit_path(version + 1)):
                self.version, self._state = version + 1, new_manifest
                return
            if not self.folder.exists(_commit_path(version + 1)):
                raise OSError(f"Could not commit to {self.folder.path}")
            version = self._newest_version()
            manifest = self._load(version)
            conflicts = [
                name
                for name in tables
                if manifest["tables"].get(name) != self._state["tables"].get(name)
            ]
            if conflicts:
                raise ConcurrentWriteError(
                    f"Another job has changed {', '.join(conflicts)}"
                )

    def _newest_version(self) -> int:
        versions = [
            name.removesuffix(".json")
            for name in self.folder.names(COMMIT_LOG_DIR)
            if name.endswith(".json")
        ]
        return max(map(int, versions), default=0)

    def _load(self, version: int) -> dict:
        return (
            json.loads(self.folder.read_text(_commit_path(version)))
            if version
            else {"tables": {}, "marks": {}}
        )


def _commit_path(version: int) -> str:
    return f"{COMMIT_LOG_DIR}/{version:012d}.json"


def _parse_partition_value(folder: str) -> str:
    return unquote(folder.rsplit("=", 1)[1])


def _format_partition_values(partitions: Collection) -> set[str]:
    return {NULL_PARTITION if value is None else str(value) for value in partitions}
