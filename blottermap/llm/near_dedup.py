"""Near-duplicate detection using locality-sensitive hashing (LSH) on DartMinHash signatures.

Texts whose signatures match in a band share a bucket. A bucket may hold a third of the corpus, so its pairs are never
enumerated. Each member is compared only with the bucket's center, which resolves nearly every bucket. If the other
members still span several clusters, an exact similarity join on their rarest passages finds the remaining edges.
Every edge is verified against both full texts.

Joins use sort-merge hints because both sides grow with the corpus. Near duplicates and their buckets compress so well
that Spark, estimating from file sizes, would otherwise broadcast tables that are many times larger in memory.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blottermap.llm.batches import slice_batches
from blottermap.llm.components import connected_components
from blottermap.llm.corpus import string_or_empty, row_key, materialize_with_row_ids
from blottermap.llm.dart_minhash import band_keys, compute_signatures
from blottermap.llm.duplicates import (
    filter_retained_rows,
    dedup_sort_key,
    with_dedup_decisions,
)
from blottermap.llm.grouping import with_group_aggregates
from blottermap.llm.shingles import weighted_jaccard, weighted_shingles
from blottermap.operators.relational import join_around_hot_keys
from blottermap.storage.scratch import write_scratch_table

# Tolerance for comparing weight sums, so that floating-point error does not drop pairs exactly at the threshold.
ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity ``s`` shares no bucket with probability ``(1 - s ** band_width) ** bands``. By default, this
    false negative rate is three in a million at the threshold, and less than one in a trillion at 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_width: int = 5
    seed: int = 0


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``class_id``, ``class_size`` and ``kept`` for each input row.

    Two texts share an edge if the weighted Jaccard similarity of their ``weighted_shingles`` meets the threshold, and
    each connected component is a cluster. Texts are not truncated. Those shorter than a shingle match only texts with
    the same words, and null, empty and blank texts form one cluster. Exactly one row per cluster is kept, even among
    identical rows: the one with the smallest ``doc_id`` (nulls last), which becomes the ``class_id``. Extra columns may
    have any name, and empty input returns an empty result.
    """
    decisions = _flag_duplicates(docs.select("doc_id", "text"), config)
    return decisions.selectExpr(
        "doc_id", "keep_id as class_id", "group_size as class_size", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, preserving all columns."""
    return filter_retained_rows(docs, _flag_duplicates(docs, config))


def _flag_duplicates(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Flag the rows to keep. Rows with identical weighted shingles share one ``node``, so they add no search cost."""
    texts = docs.select("doc_id", row_key(docs), string_or_empty("text").alias("text"))
    sketches = materialize_with_row_ids(
        _compute_sketches(texts, config), "row_no", "sketches"
    )
    by_content = sketches.groupBy("content").agg(
        F.min(dedup_sort_key()).alias("first_row"),
        F.count("*").alias("n_rows"),
        F.first("buckets").alias("buckets"),
    )
    nodes = materialize_with_row_ids(by_content, "node", "nodes")
    clustered = _with_root(nodes.drop("buckets"), _cluster_nodes(nodes, texts, config))
    cluster_aggs = [
        F.min("first_row").alias("keeper"),
        F.sum("n_rows").alias("group_size"),
    ]
    return with_dedup_decisions(
        sketches,
        with_group_aggregates(
            clustered, "root", cluster_aggs, "node", "group_size > 1"
        ),
        "content",
    )


def _cluster_nodes(
    nodes: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compute connected components over all similar node pairs that share a bucket."""
    members = _bucket_members(nodes)
    candidates = nodes.select("node", "first_row.row_key").join(
        members.select("node").distinct().hint("merge"), "node"
    )
    unique_texts = texts.join(candidates.hint("merge"), "row_key").dropDuplicates(
        ["row_key"]
    )
    candidate_texts = write_scratch_table(
        unique_texts.select("node", "text"), "candidates"
    )

    non_centers = members.filter("node != center")
    center_pairs = non_centers.selectExpr("center as a", "node as b")
    roots = connected_components(_verify_pairs(center_pairs, candidate_texts, config))

    clustered = _with_root(non_centers.filter("bucket_size > 2"), roots)
    is_split = (F.min("root") < F.max("root")).alias("is_split")
    unresolved = (
        with_group_aggregates(clustered, "bucket", [is_split], "node", "is_split")
        .select("node", "root")
        .distinct()
    )
    passages = _find_shared_passages(
        candidate_texts.join(unresolved.hint("merge"), "node"), config
    )
    cross_cluster_edges = _verify_pairs(
        _generate_candidate_pairs(passages), candidate_texts, config
    ).selectExpr("root_a as a", "root as b")
    return (
        roots
        if cross_cluster_edges.isEmpty()
        else connected_components(cross_cluster_edges.union(roots))
    )


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Materialize the members of each multi-node bucket, with the bucket's size and ``center``.

    The center is the member with the largest total bucket size. Among edited copies of a document, it is the closest
    to the original and therefore the most likely to match the others.
    """
    memberships = nodes.select("node", F.explode("buckets").alias("bucket"))
    collisions = with_group_aggregates(
        memberships,
        "bucket",
        [F.count("*").alias("bucket_size")],
        "node",
        "bucket_size > 1",
    )
    centrality = F.sum("bucket_size").over(Window.partitionBy("node"))
    scored = write_scratch_table(
        collisions.withColumn("centrality", centrality), "centralities"
    )
    center = F.max_by("node", F.struct("centrality", "node")).alias("center")
    return write_scratch_table(
        with_group_aggregates(scored, "bucket", [center], "node").drop("centrality"),
        "buckets",
    )


def _with_root(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots.hint("merge"), "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Replace each text with a hash of its weighted shingles and its LSH bucket keys."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingle_sets = weighted_shingles(batch["text"], config.shingle_words)
            entries = np.column_stack(
                [shingle_sets.elements, shingle_sets.weights.view(np.uint64)]
            )
            digests = [
                xxhash.xxh3_128_digest(doc_entries)
                for doc_entries in np.split(entries, shingle_sets.bounds[1:-1])
            ]
            signatures = compute_signatures(
                shingle_sets, config.bands * config.band_width, config.seed
            )
            buckets = list(band_keys(signatures, config.bands))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "row_key": batch["row_key"],
                    "content": digests,
                    "buckets": buckets,
                }
            )

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        sketch_batches,
        f"doc_id {id_type}, row_key binary, content binary, buckets array<long>",
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Materialize the distinct ``pairs`` whose texts for nodes ``a`` and ``b`` meet the similarity threshold."""
    columns = pairs.columns

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            left, right = (
                weighted_shingles(batch[name], config.shingle_words)
                for name in ("text_a", "text_b")
            )
            yield batch.select(columns).filter(
                weighted_jaccard(left, right) >= config.threshold - ROUNDING_TOLERANCE
            )

    unique_pairs = write_scratch_table(pairs.distinct(), "pairs")
    with_text_a = join_around_hot_keys(
        unique_pairs, texts.toDF("a", "text_a").hint("merge"), ["a"], "inner"
    )
    text_pairs = with_text_a.join(texts.toDF("b", "text_b").hint("merge"), "b")
    return write_scratch_table(
        text_pairs.mapInArrow(verify_batches, unique_pairs.schema), "links"
    )


def _find_shared_passages(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Materialize the passages that could still connect each node to another cluster.

    A passage is a set of shingles that occur in the same nodes. The overlap of two nodes is at most the weight of their
    rarest shared passage plus that of all more frequent ones. This bounds the other node's ``size`` by
    ``largest_partner``, as in the positional filter of Xiao et al., "Efficient Similarity Joins for Near Duplicate
    Detection" (2008). Boilerplate sorts last in this order, so it is pruned unless it makes up nearly the whole text.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingle_sets = weighted_shingles(batch["text"], config.shingle_words)
            row_indices = shingle_sets.owners()
            yield pa.record_batch(
                {
                    "node": batch["node"].take(row_indices),
                    "root": batch["root"].take(row_indices),
                    "size": shingle_sets.totals()[row_indices],
                    "shingle": shingle_sets.elements.view(np.int64),
                    "weight": shingle_sets.weights,
                }
            )

    shingles = texts.mapInArrow(
        explode_shingles,
        "node long, root long, size double, shingle long, weight double",
    )
    shingle_aggs = [
        F.count("*").alias("n_holders"),
        F.bit_xor(F.xxhash64("node")).alias("passage"),
        F.min("size").alias("smallest_holder"),
        (F.min("root") < F.max("root")).alias("spans_classes"),
    ]
    passages = (
        with_group_aggregates(
            shingles, "shingle", shingle_aggs, "node", "spans_classes"
        )
        .groupBy("node", "root", "size", "passage", "n_holders", "smallest_holder")
        .agg(F.sum("weight").alias("weight"))
    )
    max_overlap = F.sum("weight").over(
        Window.partitionBy("node").orderBy(F.desc("n_holders"), "passage")
    )
    threshold = config.threshold - 2 * ROUNDING_TOLERANCE
    with_bounds = passages.withColumn(
        "largest_partner", max_overlap * (1 + 1 / threshold) - F.col("size")
    )
    can_match = F.col("largest_partner") >= F.greatest(
        "smallest_holder", threshold * F.col("size")
    )
    candidates = with_bounds.filter(can_match).select(
        "passage", "node", "root", "size", "largest_partner"
    )
    return write_scratch_table(candidates, "passages")


def _generate_candidate_pairs(passages: DataFrame) -> DataFrame:
    """Generate cross-cluster node pairs that satisfy the size bounds of a shared passage.

    The smaller node of each pair is first joined to one aggregate row per cluster. This avoids intra-cluster pairs,
    regardless of cluster size, and prunes entire clusters that fall outside the bounds.
    """
    smaller_nodes = passages.filter("size <= largest_partner").toDF(
        "passage", "a", "root_a", "size_a", "limit_a"
    )
    cluster_bounds = passages.groupBy("passage", "root").agg(
        F.min("size").alias("size"), F.max("largest_partner").alias("largest_partner")
    )
    pair_filter = "root != root_a and size <= limit_a and size_a <= largest_partner"
    candidate_clusters = (
        smaller_nodes.join(cluster_bounds.hint("merge"), "passage")
        .filter(pair_filter)
        .drop("size", "largest_partner")
    )
    pairs = candidate_clusters.join(passages.hint("merge"), ["passage", "root"]).filter(
        pair_filter
    )
    return pairs.filter("size_a < size or size_a = size and a < node").selectExpr(
        "a", "node as b", "root_a", "root"
    )
