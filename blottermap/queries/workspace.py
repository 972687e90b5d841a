"""Warehouse setup for the built-in queries."""

from pyspark.sql import SparkSession

from blottermap.sources.tables import ParquetTableSource
from blottermap.storage.scratch import new_scratch_path
from blottermap.storage.warehouse import Warehouse


def open_warehouse(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> Warehouse:
    """Open a warehouse seeded from the tables in ``data_dir``, at ``root`` if given or else at a new scratch path."""
    return Warehouse(
        spark,
        root or new_scratch_path(spark, "warehouse"),
        base=ParquetTableSource(spark, data_dir),
    )
