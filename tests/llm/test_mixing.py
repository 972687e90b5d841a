import math
import re
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from blottermap.llm import queries
from blottermap.llm.mixing import (
    MixConfig,
    mix_sources,
    plan_mix,
    with_systematic_copies,
)
from tests.llm.samples import EDGE_CASE_DOCUMENTS, collect_multiset, documents, prose

SOURCES = ["hot"] * 6 + ["Z", "a", "b", "b", "", "\uffff", "😀", None]
DOCS = [
    *EDGE_CASE_DOCUMENTS,
    (9, " ", "blank"),
    *((100 + n, prose(n, n * 7 % 300), SOURCES[n % 14]) for n in range(400)),
]


def words(text: str | None) -> int:
    return len(re.findall("[^ \t-\r]+", text or ""))


def reference_mix_targets(sizes: Counter, weights: dict) -> dict:
    targets, budget = {}, Fraction(3, 2) * sizes.total()
    while True:
        uncapped = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
        shares = {
            source: budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        capped = {
            source: 2 * sizes[source]
            for source, share in shares.items()
            if share > 2 * sizes[source]
        }
        if not capped:
            return targets | shares
        targets, budget = targets | capped, budget - sum(capped.values())


def assert_meets_targets(
    rows: list, docs: list[tuple], weights: dict | None = None
) -> None:
    assert Counter((row.doc_id, row.size, row.source) for row in rows) == Counter(
        (doc_id, words(text), source) for doc_id, text, source in docs
    )
    sizes = Counter()
    for row in rows:
        sizes[row.source] += row.size
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_mix_targets(
        sizes, weights or dict(zip(sorted_sources, cycle([5, 2, 1])))
    )
    for source, size in sizes.items():
        source_rows, target = [
            row for row in rows if row.source == source
        ], targets.get(source, 0)
        assert abs(sum(row.size * row.copies for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )
        for row in source_rows:
            assert (row.source_size, row.target) == (size, pytest.approx(float(target)))
            assert row.copies in (
                (math.floor(target / size), math.ceil(target / size))
                if row.size
                else (0,)
            )


def test_sources_meet_targets_regardless_of_partitioning(spark):
    docs = documents(spark, DOCS)
    rows = plan_mix(docs).collect()
    assert_meets_targets(rows, DOCS)

    mixed_df = mix_sources(docs.repartition(7))
    assert mixed_df.columns == docs.columns
    expected = Counter(
        (row.doc_id, row.size, row.source) for row in rows for _ in range(row.copies)
    )
    assert (
        Counter((row.doc_id, words(row.text), row.source) for row in mixed_df.collect())
        == expected
    )


def test_explicit_weights_exclude_unlisted_sources_and_can_all_be_capped(spark):
    weights = {"b": 3, None: 1}
    assert_meets_targets(
        plan_mix(documents(spark, DOCS), MixConfig(weights)).collect(), DOCS, weights
    )


def test_systematic_sampling_is_unbiased(spark):
    df = spark.range(4_000).selectExpr("id div 4 as trial", "id % 4 as place")
    sampled = with_systematic_copies(
        df, 0.1 + 0.6 * F.col("place"), "trial", ["place"], seed=1
    ).toPandas()
    assert set(sampled.groupby("trial").copies.sum()) == {4}
    assert sampled.groupby("place").copies.mean().tolist() == pytest.approx(
        [0.1, 0.7, 1.3, 1.9], abs=0.05
    )


def test_empty_input_returns_empty_plan(spark):
    assert plan_mix(documents(spark, [])).collect() == []


def test_query_meets_targets_on_sample_data(spark, data_dir):
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    rows = queries.source_mix(spark, data_dir).collect()
    assert_meets_targets(
        rows, [(doc["doc_id"], doc["text"], doc["source"]) for doc in docs]
    )
    assert all(row.taken == row.size * row.copies for row in rows)


def test_integer_sampling_rate_gives_exact_copy_count(spark):
    df = spark.range(3_000).selectExpr("id % 2 as trial", "id as place")
    assert collect_multiset(
        with_systematic_copies(df, F.lit(2.0), "trial", ["place"], seed=1), "copies"
    ) == {(2,): 3_000}


@pytest.mark.parametrize(
    "settings", [{"weights": ()}, {"weights": {"a": -1}}, {"max_epochs": math.inf}]
)
def test_rejects_invalid_mix_config(settings):
    with pytest.raises(ValueError, match="needs a weight"):
        MixConfig(**settings)


def test_rows_differing_by_one_microsecond_stay_distinct(spark):
    docs = spark.range(2).selectExpr(
        "1 as doc_id", "'word' as text", "'a' as source", "timestamp_micros(id) as seen"
    )
    assert collect_multiset(
        mix_sources(docs, MixConfig(total_share=1))
    ) == collect_multiset(docs)
