"""Mixing sources to target weights by systematic sampling, in built-in functions only."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blottermap.llm.corpus import row_key, replicate_rows, word_count
from blottermap.llm.grouping import with_auto_bucketed_prefix_sum
from blottermap.operators.relational import join_around_hot_keys
from blottermap.storage.scratch import write_scratch_table

# Expected copies are added up as whole numbers of parts, so that the sums are exact however the rows are partitioned.
PARTS_PER_COPY = 10**12


@dataclass(frozen=True)
class MixConfig:
    """How many words to take of each source.

    ``weights`` are given by source, where an unnamed source gets none, or as a list that is dealt out again and again
    to the sources in code point order, null last. The sources share ``total_share`` times all words by weight. None
    gets more than ``max_epochs`` times its own words; what it cannot take goes to the others, again by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    total_share: float = 1.5
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or not all(
            0 <= number < math.inf
            for number in (*weights, self.total_share, self.max_epochs)
        ):
            raise ValueError(
                "A mix needs a weight, and none of its numbers may be negative or infinite"
            )


def plan_mix(docs: DataFrame, mix: MixConfig = MixConfig()) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``.

    Sizes are in words of the whole text. A document's ``copies`` are its source's ``target / source_size``, rounded up
    or down. Documents are sampled in order of size, so a source misses its target by less than its largest document.
    The outcome depends on the rows and the seed alone. A null source is a source, texts without words get no copy, and
    repeated rows and null ids are documents like any other. Other columns may have any name, and an empty table gives
    an empty result.
    """
    planned = _build_sampling_plan(docs.select("doc_id", "source", "text"), mix)
    return planned.select("doc_id", "source", "size", "source_size", "target", "copies")


def mix_sources(docs: DataFrame, mix: MixConfig = MixConfig()) -> DataFrame:
    """Each row of ``docs`` as often as ``plan_mix`` says, unchanged and with all its columns."""
    return replicate_rows(docs, _build_sampling_plan(docs, mix))


def with_systematic_copies(
    rows: DataFrame, expected: Column, within: str, order: Sequence, seed: int
) -> DataFrame:
    """Add ``copies``, which is ``expected`` on average and adds up to its sum in each group to within one.

    The expected copies of a group are laid end to end, starting at one random offset, and a row gets a copy for each
    whole number that its stretch crosses.
    """
    own = (expected * PARTS_PER_COPY).cast("decimal(20, 0)")
    offset = F.pmod(F.xxhash64(F.lit(seed), within), F.lit(PARTS_PER_COPY))
    past_last_boundary = (F.col("_before") + offset) % PARTS_PER_COPY
    crossed = F.call_function("div", past_last_boundary + own, F.lit(PARTS_PER_COPY))
    summed = with_auto_bucketed_prefix_sum(rows, "_before", own, [within], order)
    return summed.withColumn("copies", crossed.cast("int")).drop("_before")


def _build_sampling_plan(docs: DataFrame, mix: MixConfig) -> DataFrame:
    sized = docs.select(
        "doc_id",
        row_key(docs),
        F.col("source").cast("string"),
        word_count("text").alias("size"),
    )
    rows = write_scratch_table(sized, "sizes")
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = _with_targets(
        write_scratch_table(_with_weights(sources, mix.weights), "sources"), mix
    )

    # Wrapped in a struct, a null source matches itself.
    key = F.struct("source").alias("key")
    targeted = join_around_hot_keys(
        rows.select("*", key), targets.select(key, "source_size", "target"), ["key"]
    )
    expected = F.when(
        F.col("size") > 0, F.col("target") / F.col("source_size")
    ).otherwise(0)
    return with_systematic_copies(
        targeted.drop("key"),
        expected,
        "source",
        ["size", "doc_id", "row_key"],
        mix.seed,
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        named = (
            F.when(F.col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*named, F.lit(0.0)))
    ranked = with_auto_bucketed_prefix_sum(
        sources, "rank", F.lit(1), [], [F.asc_nulls_last("source")]
    )
    turn = (F.col("rank") % len(weights)).cast("int")
    return ranked.withColumn(
        "weight", F.lit([float(weight) for weight in weights])[turn]
    ).drop("rank")


def _with_targets(sources: DataFrame, mix: MixConfig) -> DataFrame:
    """Raise the words per unit of weight until the sources that are not yet full take all that is left.

    Each round fetches one number, so there may be any number of sources.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    limit = size * float(mix.max_epochs)
    per_weight, n_open = 0.0, None
    while True:
        is_open = weight * per_weight < limit
        left = (
            F.sum(size) * mix.total_share
            - F.sum(F.when(is_open, 0).otherwise(size)) * mix.max_epochs
        )
        open_weight = F.sum(F.when(is_open, weight.cast("decimal(38, 18)")))
        raised, still_open = sources.agg(
            F.try_divide(left.cast("double"), open_weight), F.count_if(is_open)
        ).first()
        if raised is None or still_open == n_open:
            return sources.withColumn("target", F.least(weight * per_weight, limit))
        per_weight = max(per_weight, raised)
        n_open = still_open
