"""Persist intermediate results to shared storage so that they survive executor loss."""

import logging
import re
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

log = logging.getLogger(__name__)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="blottermap-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark).rstrip('/')}/{prefix}-{uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_scratch_root(rows.sparkSession))
    return rows.checkpoint()


def write_scratch_table(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``rows`` as Parquet, which is smaller than a checkpoint and has accurate sizes for join planning."""
    path = new_scratch_path(rows.sparkSession, prefix)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def report(rejected_df: DataFrame, label: str, path: str | None = None) -> str:
    """Write rejected inputs as JSON Lines to a new directory, log a warning if there are any, and return the path."""
    spark = rejected_df.sparkSession
    path = path or new_scratch_path(spark, label)
    rejected_df.write.json(path)
    first_row = spark.read.text(path).first()
    if first_row:
        log.warning(
            "%s, listed in %s, such as %s",
            label.replace("-", " "),
            path,
            first_row.value,
        )
    return path
