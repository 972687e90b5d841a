"""Read and validate yearly offense CSV files. Each file passes or fails as a whole, however many tasks read it.

``files`` is either rows of the ``offense_files`` table or a listing of landed files, which has ``path`` and ``bytes``
columns instead of ``body``. A listing can be filtered before any file is read.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blottermap.execution import repartition_if_small
from blottermap.functions.csv_text import (
    csv_validation_error,
    csv_record_count,
    split_csv_records,
    parse_csv_record,
)
from blottermap.operators.relational import with_pushdown_barrier
from blottermap.schemas import OFFENSE_FIELDS
from blottermap.sources.large_csv import read_in_parts
from blottermap.storage.scratch import checkpoint

FILE_KEY = ["file_name", "run_at", "file_year"]

# The input is considered skewed if a body exceeds both this size and twice the average bytes per core.
LARGE_BODY_BYTES = 8 * 2**20

# Maximum number of invalid file names to broadcast. Above this, fall back to a shuffle join.
MAX_BROADCAST_NAMES = 100_000


def load_file_bodies(files: DataFrame) -> DataFrame:
    """Return at least one ``body`` row per file. Landed files are read by split, producing one row per chunk."""
    if "body" in files.columns:
        return files
    empty_files = files.filter("bytes = 0").select(*FILE_KEY, F.lit("").alias("body"))
    file_sizes = dict(files.filter("bytes > 0").select("path", "bytes").collect())
    if not file_sizes:
        return empty_files
    return (
        files.select(FILE_KEY)
        .join(read_in_parts(files.sparkSession, file_sizes), "file_name")
        .unionByName(empty_files)
    )


def validate_offense_files(files: DataFrame) -> DataFrame:
    """Return one row per file with its rejection ``reason``, or ``record_count`` if valid. Values are not checked.

    ``body_bytes`` is the total size of the file's chunks, and ``largest_body`` is the size of the largest chunk.
    """
    body = F.col("body")
    chunk_stats = repartition_if_small(load_file_bodies(files)).select(
        *FILE_KEY,
        csv_validation_error(body, len(OFFENSE_FIELDS)).alias("reason"),
        csv_record_count(body).alias("records"),
        F.octet_length(body).alias("size"),
    )
    return chunk_stats.groupBy(FILE_KEY).agg(
        F.min("reason").alias("reason"),
        F.when(F.count("reason") == 0, F.sum("records")).alias("record_count"),
        F.sum("size").alias("body_bytes"),
        F.max("size").alias("largest_body"),
    )


def check_offense_files(files: DataFrame) -> DataFrame:
    """Return the validation status of each file and its run. One invalid file blocks the whole run from loading."""
    file_results = checkpoint(validate_offense_files(files)).withColumn(
        "ok", F.col("reason").isNull()
    )
    run_results = file_results.groupBy("run_at").agg(F.bool_and("ok").alias("run_ok"))
    return file_results.join(run_results, "run_at").select(
        *FILE_KEY, "ok", "record_count", "run_ok", "reason"
    )


def scan_offense_csv(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the parsed records of all valid files, and the invalid files with their rejection ``reason``."""
    chunks = load_file_bodies(files)
    file_results = checkpoint(validate_offense_files(chunks).drop("record_count"))
    invalid_count, max_bytes, total_bytes = file_results.selectExpr(
        "count(reason)", "max(largest_body)", "sum(body_bytes)"
    ).first()
    invalid_files = file_results.filter("reason is not null").select(
        "file_name", "reason"
    )
    invalid_files = (
        F.broadcast(invalid_files)
        if invalid_count <= MAX_BROADCAST_NAMES
        else invalid_files
    )
    records = parse_offense_records(
        chunks.join(invalid_files, "file_name", "left_anti"),
        max_bytes or 0,
        total_bytes or 0,
    )
    return records, files.join(invalid_files, "file_name")


def parse_offense_records(
    valid_chunks: DataFrame, max_bytes: int = 0, total_bytes: int = 0
) -> DataFrame:
    """Parse validated CSV bodies into rows of raw strings, mapping fields by position.

    If the body sizes indicate skew, repartition the records across all cores before parsing their fields.
    """
    exploded_records = F.posexplode(split_csv_records(F.col("body"))).alias(
        "record_no", "record"
    )
    records = (
        repartition_if_small(valid_chunks)
        .select(*FILE_KEY, exploded_records)
        .filter("record_no > 0")
    )
    parallelism = valid_chunks.sparkSession.sparkContext.defaultParallelism
    if max_bytes > max(LARGE_BODY_BYTES, 2 * total_bytes / parallelism):
        records = records.repartition(parallelism, "file_name", "record_no")
    # Block predicate pushdown so downstream filters never run on headers, which may have any number of fields.
    parsed = with_pushdown_barrier(
        records.select(*FILE_KEY, parse_csv_record(F.col("record")).alias("values")),
        "values",
    )
    field_exprs = [
        f"values[{index}] as {name}" for index, name in enumerate(OFFENSE_FIELDS)
    ]
    return parsed.selectExpr(
        "file_name", "file_year", *field_exprs, "run_at as _loaded_at"
    )
