"""Skew-resistant alternatives to window functions that avoid shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blottermap.storage.scratch import write_scratch_table

# One salt per bit of a long, so the salts a group uses fit in a bitmask.
SALT_BUCKETS = 64


def with_group_aggregates(
    df: DataFrame,
    key: str,
    aggregates: Sequence[Column],
    spread_by: str,
    having: str = "true",
) -> DataFrame:
    """Add per-group ``aggregates`` to each row, keeping only the groups that satisfy ``having``.

    Partial aggregation happens before the shuffle. Results are joined back on the key and a salt derived from
    ``spread_by``, and are replicated only to the salts their group uses. The key must not be null, and ``df`` is read
    twice. Neither side is broadcast, because Spark would estimate the size of exploded rows from their source files.
    """
    salted = df.withColumn(
        "_lane", F.pmod(F.xxhash64(spread_by), F.lit(SALT_BUCKETS)).cast("int")
    )
    groups = (
        salted.groupBy(key)
        .agg(*aggregates, F.expr("bit_or(shiftleft(1L, _lane)) as _lanes"))
        .filter(having)
    )
    used_salts = F.filter(
        F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1)),
        lambda salt: F.bit_get("_lanes", salt) == 1,
    )
    replicated_groups = groups.withColumn("_lane", F.explode(used_salts)).drop("_lanes")
    return salted.join(replicated_groups.hint("merge"), [key, "_lane"]).drop("_lane")


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_by: Sequence[str],
    bucket: Column,
    order_by: Sequence[str | Column],
) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` within each group, ordered by ``bucket`` and then ``order_by``.

    Buckets are summed in parallel and only their totals are combined, so a group may span the whole table. Null is
    treated like any other key. ``df`` is read twice, so it should be materialized.
    """
    preceding = (Window.unboundedPreceding, -1)
    bucketed = df.withColumn("_bucket", F.struct(*group_by, bucket.alias("_number")))
    totals = bucketed.groupBy("_bucket").agg(F.sum(value).alias("_total"))
    group_window = (
        Window.partitionBy(*(f"_bucket.{key}" for key in group_by))
        .orderBy("_bucket")
        .rowsBetween(*preceding)
    )
    offsets = totals.select(
        "_bucket",
        F.coalesce(F.sum("_total").over(group_window), F.lit(0)).alias("_offset"),
    )
    local_sum = F.sum(value).over(
        Window.partitionBy("_bucket").orderBy(*order_by).rowsBetween(*preceding)
    )
    summed = bucketed.join(offsets, "_bucket").withColumn(
        output_col, F.col("_offset") + F.coalesce(local_sum, F.lit(0))
    )
    return summed.drop("_bucket", "_offset")


def with_auto_bucketed_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
) -> DataFrame:
    """Apply ``with_prefix_sum`` over evenly sized buckets created by range partitioning on the sort order."""
    partitioned = df.repartitionByRange(*group_by, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    materialized = write_scratch_table(partitioned, "ranges")
    return with_prefix_sum(
        materialized, output_col, value, group_by, F.col("_range"), order_by
    ).drop("_range")
