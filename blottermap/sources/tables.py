"""Read input tables by name."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blottermap.schemas import INPUT_TABLES
from blottermap.storage.files import HadoopDirectory

# Cap the micro-batch size for backlogs. Raise maxFileAge, as the default skips files a week older than the newest.
STREAM_OPTIONS = {"maxBytesPerTrigger": 256 * 2**30, "maxFileAge": "36500d"}


class TableSource(Protocol):
    """Interface for reading tables from Parquet exports, landed files or a warehouse."""

    def has(self, name: str) -> bool: ...

    def read(self, name: str) -> DataFrame: ...


@dataclass(frozen=True)
class ParquetTableSource:
    """A directory that stores each table as ``<name>.parquet``, either a single file or a directory of files."""

    spark: SparkSession
    path: str

    def has(self, name: str) -> bool:
        return name in INPUT_TABLES and HadoopDirectory(self.spark, self.path).exists(
            f"{name}.parquet"
        )

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_TABLES[name]).parquet(
            f"{self.path}/{name}.parquet"
        )

    def stream(self, name: str) -> DataFrame:
        """Read the table's existing and newly added files as a stream."""
        reader = self.spark.readStream.schema(INPUT_TABLES[name]).options(
            **STREAM_OPTIONS
        )
        # readStream treats a plain path as a directory. The braces make it a glob, which can also match a file.
        return reader.parquet(f"{self.path}/{{{name}.parquet}}")


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(
            [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
        .limit(0)
    )


def read_or_empty(spark: SparkSession, source: TableSource, name: str) -> DataFrame:
    """Read an input table, or return an empty DataFrame if it does not exist."""
    return (
        source.read(name)
        if source.has(name)
        else empty_table(spark, INPUT_TABLES[name])
    )
