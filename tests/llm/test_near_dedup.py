import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from blottermap.llm import near_dedup, queries
from blottermap.llm.batches import lengths_to_offsets
from blottermap.llm.components import connected_components
from blottermap.llm.dart_minhash import compute_signatures
from blottermap.llm.near_dedup import find_near_duplicates
from blottermap.llm.shingles import WeightedSets
from tests.builders import get_physical_plan
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    collect_multiset,
    documents,
    replace_words,
    prose,
    table,
)


def make_weighted_sets(*sets: dict[int, float]) -> WeightedSets:
    elements = np.array(
        [element for weighted_set in sets for element in weighted_set], np.uint64
    )
    weights = np.array(
        [weight for weighted_set in sets for weight in weighted_set.values()], float
    )
    return WeightedSets(
        elements,
        weights,
        lengths_to_offsets([len(weighted_set) for weighted_set in sets]),
    )


def weighted_jaccard(left: dict, right: dict) -> float:
    intersection = sum(
        min(left[element], right[element]) for element in left.keys() & right.keys()
    )
    return intersection and intersection / (
        sum(left.values()) + sum(right.values()) - intersection
    )


def reference_near_dedup(docs: list[tuple]) -> Counter:
    docs = sorted(docs, key=lambda doc: (doc[0] is None, doc[0] or 0))
    shingle_sets = []
    for _, text, *_ in docs:
        words = re.findall("[^ \t-\r]+", (text or "").lower())
        counts = Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )
        shingle_sets.append(
            {hash(shingle): 2 * n / (n + 1) for shingle, n in counts.items()}
        )
    labels = np.arange(len(docs))
    for a, b in combinations(range(len(docs)), 2):
        if (
            labels[a] != labels[b]
            and weighted_jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8 - 1e-9
        ):
            labels[labels == labels[b]] = labels[a]
    clusters = defaultdict(list)
    assignments = Counter()
    for doc, label in zip(docs, labels):
        clusters[label].append(doc[0])
    for ids in clusters.values():
        assignments.update(
            (doc_id, ids[0], len(ids), index == 0) for index, doc_id in enumerate(ids)
        )
    return assignments


def make_near_duplicate_documents() -> list[tuple]:
    """Build variants above and below the similarity threshold, a transitive chain, boilerplate and exact duplicates."""
    texts = [
        replace_words(prose(seed, 200), n % 7, (seed, n))
        for seed in range(4)
        for n in range(1, 25)
    ]
    chain_words = prose("chain", 400).split(" ")
    texts += [" ".join(chain_words[start : start + 150]) for start in range(0, 250, 12)]
    texts += [
        f"{prose('boilerplate', 80)} {prose(('own', n), 6 + n // 2)}" for n in range(80)
    ]
    texts += [prose("copied", 50)] * 120 + [
        prose("copied", 50).replace("a", "A").replace(" ", "\n ")
    ]
    texts += [
        prose("at the threshold", 84),
        prose("at the threshold", 104),
        prose("below", 83),
        prose("below", 104),
    ]
    texts += [f"{'spam ' * 500} {prose(('unrelated', n), 30)}" for n in range(2)]
    random.Random(0).shuffle(texts)
    return [(100 + index, text, None) for index, text in enumerate(texts)]


@pytest.mark.parametrize("scale", [0.02, 1, 500])
def test_signature_match_rate_estimates_weighted_jaccard(scale):
    rng = random.Random(scale)
    left = {element: scale * rng.expovariate(1) for element in range(60)}
    right = {
        element: left.get(element, scale) * rng.choice([0.5, 1, 1, 3])
        for element in range(10, 65)
    }
    left_signature, right_signature = compute_signatures(
        make_weighted_sets(left, right), 2048
    )
    assert (left_signature == right_signature).mean() == pytest.approx(
        weighted_jaccard(left, right), abs=0.04
    )


def test_signatures_are_independent_of_batching():
    sets = [{element: 1.5 for element in range(size)} for size in range(80)]
    batched = compute_signatures(make_weighted_sets(*sets), 64)
    assert all(
        (compute_signatures(make_weighted_sets(weights), 64)[0] == row).all()
        for weights, row in zip(sets, batched)
    )
    assert np.isfinite(batched[1:].view(float)).all()


def test_clusters_match_all_pairs_reference(spark):
    docs = (
        EDGE_CASE_DOCUMENTS
        + make_near_duplicate_documents()
        + [(8, replace_words(prose("very long", 60_000), 500, 0), None)]
    )
    assert collect_multiset(
        find_near_duplicates(documents(spark, docs))
    ) == reference_near_dedup(docs)


def test_finds_all_duplicates_with_single_lsh_bucket(spark, monkeypatch):
    monkeypatch.setattr(
        near_dedup, "band_keys", lambda rows, bands: np.zeros((len(rows), 1), np.int64)
    )
    docs = make_near_duplicate_documents()
    assert collect_multiset(
        find_near_duplicates(documents(spark, docs))
    ) == reference_near_dedup(docs)


def test_empty_input_returns_no_clusters(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_all_pairs_reference_on_sample_data(spark, small_dir):
    docs = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    expected = reference_near_dedup([(doc["doc_id"], doc["text"]) for doc in docs])
    assert collect_multiset(queries.near_duplicates(spark, small_dir)) == expected


def test_connected_components_on_long_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((2_000, leaf) for leaf in range(1_000, 1_500)),
        (2_000, 1_000),
        (9_000, 9_000),
    ]
    expected = {node: 0 for node in range(1, 200)} | {
        node: 1_000 for node in [*range(1_001, 1_500), 2_000]
    }
    assert sorted(
        connected_components(table(spark, edges, "a long, b long")).collect()
    ) == sorted(expected.items())


def test_small_file_sizes_do_not_trigger_auto_broadcast(spark, written_plans):
    words = [f"word{index}" for index in range(100)]
    docs = [(doc_id, " ".join([*words, f"ending{doc_id}"])) for doc_id in range(4)]
    clusters_df = find_near_duplicates(table(spark, docs, "doc_id long, text string"))
    assert written_plans and not any(
        "Broadcast" in plan for plan in [*written_plans, get_physical_plan(clusters_df)]
    )
    assert sorted(clusters_df.collect()) == [
        (doc_id, 0, 4, doc_id == 0) for doc_id in range(4)
    ]
