"""Pack documents into fixed-length training sequences, splitting only those that exceed the sequence length."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blottermap.llm.batches import (
    to_binary_array,
    slice_batches,
    lengths_to_offsets,
    enumerate_runs,
)
from blottermap.llm.best_fit import Placement, best_fit_decreasing
from blottermap.llm.corpus import string_or_empty, materialize_with_row_ids
from blottermap.llm.grouping import with_prefix_sum
from blottermap.llm.tokenizing import ENCODE_BATCH_BYTES, Encoder, Vocabulary

SEQUENCE_TOKENS = 1024
END_ID = 2

# Equal-length pieces are ranked in buckets to limit skew. Buckets stay this small even if all pieces have one length.
MIN_BUCKETS = 256
PIECES_PER_BUCKET = 50_000


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = END_ID,
) -> DataFrame:
    """Split documents with ``split_documents`` and assign each piece a ``sequence_id`` and ``offset``."""
    return assign_pieces_to_sequences(
        split_documents(docs, vocabulary, capacity, eos_id), capacity
    )


def split_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = END_ID,
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, and return ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Documents longer than ``capacity`` tokens are split into pieces of that length; the first piece may be shorter. Null
    or empty text yields only the EOS token. Duplicate rows and null IDs are processed normally, extra columns may have
    any name, and empty input returns an empty result.
    """

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary, eos_id)
        for batch in slice_batches(batches, ENCODE_BATCH_BYTES):
            token_ids, offsets = encoder.encode(batch["text"])
            doc_lengths = np.diff(offsets)
            doc_indices, piece_indices = enumerate_runs(-(-doc_lengths // capacity))
            end = (
                (doc_lengths[doc_indices] - 1) % capacity + 1 + piece_indices * capacity
            )
            start = np.maximum(end - capacity, 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": start,
                    "length": end - start,
                    "ids": to_binary_array(token_ids, lengths_to_offsets(end - start)),
                }
            )

    texts = docs.select(
        F.col("doc_id").cast("long"), string_or_empty("text").alias("text")
    )
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset`` using global best-fit decreasing bin packing.

    Only the length histogram is collected to the driver, so packing efficiency does not depend on the executor count.
    Equal-length pieces are assigned in hash order. Pieces that fill a whole sequence skip the shuffle. Sequence IDs are
    unique but not consecutive.
    """
    materialized = materialize_with_row_ids(pieces, "_number", "pieces")
    short_pieces = materialized.filter(F.col("length") != capacity)
    length_counts = dict(short_pieces.groupBy("length").count().collect())
    placements, n_bins = best_fit_decreasing(length_counts, capacity)
    columns = np.array(placements, np.int64).reshape(-1, len(Placement._fields)).T
    plan = pieces.sparkSession.createDataFrame(
        pa.table(dict(zip(Placement._fields, columns)))
    )

    n_buckets = (
        MIN_BUCKETS + max(length_counts.values(), default=0) // PIECES_PER_BUCKET
    )
    bucket = F.pmod(F.xxhash64(F.coalesce("doc_id", "_number")), F.lit(n_buckets))
    ranked = with_prefix_sum(
        short_pieces, "_rank", F.lit(1), ["length"], bucket, ["doc_id", "_number"]
    )
    with_placements = ranked.join(F.broadcast(plan), "length").filter(
        "_rank >= first_rank and _rank < end_rank"
    )
    short_assignments = with_placements.select(
        *pieces.columns,
        F.expr("first_bin + (_rank - first_rank) div per_bin as sequence_id"),
        F.expr("first_offset + (_rank - first_rank) % per_bin * length as offset"),
    )
    full_assignments = materialized.filter(F.col("length") == capacity).select(
        *pieces.columns,
        (F.col("_number") + n_bins).alias("sequence_id"),
        F.lit(0).alias("offset"),
    )
    return short_assignments.unionByName(full_assignments)


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Concatenate ``ids`` into one row per sequence, with piece ``doc_ids`` and ``offsets`` for attention masks."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(pieces, F.sum("length").alias("n_tokens"))
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "pieces.doc_id as doc_ids",
            "pieces.offset as offsets",
            "aggregate(pieces.ids, X'', (joined, more) -> concat(joined, more)) as ids",
        )
    )
