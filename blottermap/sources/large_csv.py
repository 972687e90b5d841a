"""Parallel reader for CSV files of any size, producing chunks aligned to record boundaries.

Spark cannot split a multiline CSV file, because a reader cannot tell whether its split starts inside a quoted field.
That depends on the number of preceding quotes, so the first pass counts the quotes in each split and the second uses
the counts to find record boundaries. Both passes process all splits in parallel.

Spark's input splits grow with the input, so they are subdivided and repartitioned, with the partition count scaled to
the total file size. This keeps per-task sort size and memory use independent of input size. Both passes reuse the
same shuffle, so the files are scanned only once.
"""

import re
from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blottermap.storage.scratch import checkpoint

# Spark processes rows in batches of a few thousand, so keep each chunk small.
RECORDS_PER_PART = 50
LINES_PER_SPLIT = 10_000
BYTES_PER_TASK = 32 * 2**20
SPLIT_KEY = ["file_name", "split"]


def read_in_parts(
    spark: SparkSession,
    file_sizes: Mapping[str, int],
    records_per_part: int = RECORDS_PER_PART,
) -> DataFrame:
    """Read CSV files into checkpointed ``file_name`` and ``body`` rows, where each body is a standalone CSV chunk.

    A file is malformed if and only if at least one of its chunks is. A record may span any number of splits. There
    are no record boundaries after an unclosed quote, so the rest of that file is chunked at split boundaries instead.
    Empty files produce no chunks. ``file_sizes`` maps each path to its size in bytes.
    """
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        ceil(sum(file_sizes.values()) / BYTES_PER_TASK),
    )
    lines = _assign_parts(
        _read_lines(spark, list(file_sizes), num_partitions), records_per_part
    )
    is_header = F.bool_or("is_header").alias("is_header")
    grouped_lines = lines.groupBy(*SPLIT_KEY, "part", "ends_in")
    # Checkpoint to preserve partitioning downstream. Reading back files would pack them into larger partitions.
    fragments = checkpoint(grouped_lines.agg(_concat_lines("line_no"), is_header))
    # Only records that span splits are shuffled a second time.
    cross_split_groups = fragments.filter("ends_in is not null").groupBy(
        "file_name", "ends_in"
    )
    reassembled = checkpoint(cross_split_groups.agg(_concat_lines("split"), is_header))
    chunks = (
        fragments.filter("ends_in is null")
        .select(reassembled.columns)
        .union(reassembled)
    )
    # Each body must start with a header, so prepend an empty one to every chunk except the first.
    header = F.when(F.col("is_header"), "").otherwise("\n")
    return chunks.select(
        "file_name", F.concat(header, "text", F.lit("\n")).alias("body")
    )


def _read_lines(
    spark: SparkSession, paths: Sequence[str], num_partitions: int
) -> DataFrame:
    escaped_paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths]
    lines = spark.read.text(escaped_paths, lineSep="\n").selectExpr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) as file_name",
        "_metadata.file_block_start as start",
        "monotonically_increasing_id() as line_no",
        "value as text",
    )
    lines = lines.withColumn(
        "split", F.expr(f"struct(start, line_no div {LINES_PER_SPLIT} as cut)")
    ).drop("start")
    # Count quotes after the shuffle so that both passes need the same columns and Spark reuses the exchange.
    quote_parity = F.expr(
        """(octet_length(text) - octet_length(replace(text, '"'))) % 2"""
    )
    return lines.repartition(num_partitions, *SPLIT_KEY).withColumn(
        "flips", quote_parity
    )


def _summarize_splits(lines: DataFrame) -> DataFrame:
    """Compute each split's ``is_first`` flag, its initial quote state and the next split with a record boundary."""
    file_window = Window.partitionBy("file_name")
    following_window = file_window.orderBy(F.desc("split")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    has_record_end = F.expr(
        "if(begins_quoted = 1, flips > 0, first_flips = 0 or flips > 1)"
    )
    return (
        lines.groupBy(SPLIT_KEY)
        .agg(
            F.sum("flips").alias("flips"),
            F.min_by("flips", "line_no").alias("first_flips"),
        )
        .withColumn(
            "begins_quoted",
            (F.sum("flips").over(file_window.orderBy("split")) - F.col("flips")) % 2,
        )
        .withColumn("is_first", F.row_number().over(file_window.orderBy("split")) == 1)
        .withColumn(
            "next_end",
            F.min(F.when(has_record_end, F.col("split"))).over(following_window),
        )
        .select(*SPLIT_KEY, "is_first", "begins_quoted", "next_end")
    )


def _assign_parts(lines: DataFrame, records_per_part: int) -> DataFrame:
    """Add each line's chunk index within its split (``part``) and the last split of a spanning record (``ends_in``)."""
    split_window = Window.partitionBy(SPLIT_KEY).orderBy("line_no")
    ends_record = (F.col("begins_quoted") + F.sum("flips").over(split_window)) % 2 == 0
    record_no = F.count_if("ends_record").over(
        split_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    record_count = F.count_if("ends_record").over(Window.partitionBy(SPLIT_KEY))
    ends_in_sql = "case when record_no = records then next_end when record_no = 0 and begins_quoted = 1 then split end"
    return (
        lines.join(F.broadcast(_summarize_splits(lines)), SPLIT_KEY)
        .withColumn("ends_record", ends_record)
        .withColumns({"record_no": record_no, "records": record_count})
        .selectExpr(
            "*",
            "is_first and record_no = 0 as is_header",
            f"record_no div {records_per_part} as part",
            f"{ends_in_sql} as ends_in",
        )
    )


def _concat_lines(order_col: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order_col, "text")))["text"], "\n"
    ).alias("text")
