"""Shared helpers for document tables, including word counts and row keys."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blottermap.execution import repartition_if_small
from blottermap.storage.scratch import write_scratch_table

WORD = r"[^\x20\x09-\x0D]+"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir`` without enforcing a schema."""
    return repartition_if_small(spark.read.parquet(f"{data_dir}/{name}.parquet"))


def string_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once regardless of how often it is referenced."""
    return F.transform(F.array(value), func)[0]


def word_count(column: str) -> Column:
    return F.regexp_count(string_or_empty(column), F.lit(WORD)).cast("long")


def row_key(docs: DataFrame) -> Column:
    """Return a 16-byte hash of all columns. Unlike ``doc_id``, it is never null and only identical rows share it."""
    other_columns = [
        F.col("`" + name.replace("`", "``") + "`")
        for name in docs.columns
        if name != "text"
    ]
    fields = [
        value.alias(str(position))
        for position, value in enumerate([F.xxhash64("text"), *other_columns])
    ]
    row_json = F.to_json(
        F.struct(*fields),
        {
            "timestampFormat": f"{TIMESTAMP_FORMAT}XXX",
            "timestampNTZFormat": TIMESTAMP_FORMAT,
        },
    )
    return F.unhex(F.substring(F.sha2(row_json, 256), 1, 32)).alias("row_key")


def materialize_with_row_ids(df: DataFrame, id_col: str, purpose: str) -> DataFrame:
    """Add unique row ids as ``id_col`` and materialize the result, so that task recomputation cannot change them."""
    return write_scratch_table(
        df.withColumn(id_col, F.monotonically_increasing_id()), purpose
    )


def replicate_rows(docs: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Replicate each distinct row of ``docs`` by the total ``copies`` for its ``row_key`` in ``copy_counts``.

    This is the only step of a filter that shuffles full rows. Rows are deduplicated first to avoid hot keys.
    """
    distinct_docs = docs.select(
        row_key(docs), F.struct("*").alias("row")
    ).dropDuplicates(["row_key"])
    positive_counts = copy_counts.filter("copies > 0").select("row_key", "copies")
    replicated = distinct_docs.join(positive_counts, "row_key").select(
        "row", F.explode(F.sequence(F.lit(1), "copies"))
    )
    return replicated.select("row.*")
