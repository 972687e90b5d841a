"""Generic filters, joins and rankings that scale to large, skewed input."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blottermap.storage.scratch import checkpoint

# Minimum row count for a hot key. Keys missed by sampling or beyond MAX_HOT_KEYS use a regular shuffle join.
HOT_KEY_ROWS = 200_000
MAX_HOT_KEYS = 1_000
SAMPLED_ROWS_PER_HOT_KEY = 50

# Broadcast threshold for hot-key lookup rows. Above it, each row is replicated across HOT_SALTS salt values.
MAX_HOT_BYTES = 64 * 2**20
HOT_SALTS = 256


@dataclass(frozen=True)
class ProfiledKeys:
    """Join key columns and the hashes of the hot keys that would cause skew."""

    names: Sequence[str]
    hot_hashes: Sequence[int]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown on expensive ``columns`` so that downstream filters do not recompute them.

    Spark pushes a filter below the projection that parses a column, which parses it twice without reducing the
    scan. It cannot push a filter below the generator that emits the column. The data is unchanged.
    """
    other_cols = [name for name in df.columns if name not in columns]
    return df.select(*other_cols, F.inline(F.array(F.struct(*columns)))).select(
        df.columns
    )


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``, without recomputing expensive expressions."""
    return with_pushdown_barrier(df, *columns).dropna(subset=list(columns))


def null_safe_anti_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left_df`` with no matching key in ``right_df``, treating nulls as equal."""
    join_condition = F.expr(
        " and ".join(f"kept.`{name}` <=> other.`{name}`" for name in keys)
    )
    return left_df.alias("kept").join(
        right_df.alias("other"), join_condition, "left_anti"
    )


def sampled_keys(
    df: DataFrame, keys: Sequence[str], hot_key_rows: int = HOT_KEY_ROWS
) -> ProfiledKeys:
    """Detect hot keys from a sample of ``df``. Sampling still requires a full scan."""
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / hot_key_rows)
    counts = (
        df.select(F.xxhash64(*keys).alias("key_hash"))
        .sample(fraction, seed=0)
        .groupBy("key_hash")
        .count()
    )
    return ProfiledKeys(keys, _collect_hot_key_hashes(counts, hot_key_rows * fraction))


def counted_keys(
    df: DataFrame, keys: Sequence[str], count_col: str, hot_key_rows: int = HOT_KEY_ROWS
) -> ProfiledKeys:
    """Detect hot keys from pre-aggregated row counts. Parquet statistics let Spark skip files with no hot keys."""
    counts = df.select(
        F.xxhash64(*keys).alias("key_hash"), F.col(count_col).alias("count")
    )
    return ProfiledKeys(keys, _collect_hot_key_hashes(counts, hot_key_rows))


def join_around_hot_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str] | ProfiledKeys,
    how: str = "left",
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Run a skew-aware inner, left, semi or anti join. ``lookup_df`` must have at most one row per key.

    Hot keys are detected by sampling. Their rows use a broadcast join against at most ``MAX_HOT_KEYS`` lookup rows,
    or a salted join if those are too large to broadcast. Both strategies spread even identical rows across tasks.
    The remaining rows use a shuffle join. Both inputs may be scanned more than once, so materialize them first.
    Pass ``ProfiledKeys`` as ``keys`` to skip sampling.
    """
    key_profile = (
        keys if isinstance(keys, ProfiledKeys) else sampled_keys(df, keys, hot_key_rows)
    )
    key_cols = list(key_profile.names)
    if not key_profile.hot_hashes:
        return df.join(lookup_df, key_cols, how)
    is_hot = F.xxhash64(*key_cols).isin(list(key_profile.hot_hashes))
    hot_joined_df = _salted_join(
        df.filter(is_hot), checkpoint(lookup_df.filter(is_hot)), key_cols, how
    )
    return df.filter(~is_hot).join(lookup_df, key_cols, how).unionByName(hot_joined_df)


def rank_rows(df: DataFrame, order_by: str, within: Sequence[str] = ()) -> DataFrame:
    """Add an ascending, 1-based ``rank`` (ties share the lowest rank) and the group's row count as ``peers``.

    A plain window would sort each group in a single task. Instead, range partitions are ranked in parallel and
    offset by the row counts of the preceding partitions.
    """
    range_df = checkpoint(
        df.repartitionByRange(*within, order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    partition_counts = range_df.groupBy(*within, "_range").count()
    offsets = (
        partition_counts.groupBy(*within)
        .agg(
            F.collect_list(F.struct("_range", "count")).alias("sizes"),
            F.sum("count").alias("peers"),
        )
        .selectExpr("*", "explode(sizes._range) as _range")
        .withColumn(
            "_ahead",
            F.expr(
                "aggregate(sizes, 0L, (n, s) -> n + if(s._range < _range, s.count, 0))"
            ),
        )
        .drop("sizes")
    )
    local_rank = F.rank().over(Window.partitionBy(*within, "_range").orderBy(order_by))
    ranked_df = range_df.join(offsets, [*within, "_range"]).withColumn(
        "rank", F.col("_ahead") + local_rank
    )
    return ranked_df.drop("_range", "_ahead")


def _collect_hot_key_hashes(counts: DataFrame, min_rows: float) -> list[int]:
    hot_keys = (
        counts.filter(F.col("count") >= min_rows)
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS)
    )
    return [row.key_hash for row in hot_keys]


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str
) -> DataFrame:
    lookup_bytes = (
        lookup_df.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
        or 0
    )
    if lookup_bytes <= MAX_HOT_BYTES:
        return df.join(F.broadcast(lookup_df), keys, how)
    salted_df = df.withColumn("_salt", F.spark_partition_id() % HOT_SALTS)
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(HOT_SALTS - 1)))
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )
