import hashlib
import re
from collections import Counter, defaultdict

import duckdb
import pytest

from blottermap.llm import exact_dedup, queries
from tests.comparison import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    collect_multiset,
    documents,
    replace_words,
    prose,
)

TEXT = prose("base", 3_000)
SENTENCES = ". ".join(prose(seed, 12) for seed in range(150))
DOCS = [
    *EDGE_CASE_DOCUMENTS,
    (20, TEXT, "a"),
    (19, TEXT.replace(" ", " \r\n"), "b"),
    (21, TEXT + " ", "a"),
    (22, TEXT.replace(" ", "\u00a0", 1), "a"),
    (23, TEXT[:-1] + "!", "a"),
    (24, "語" * 40_000, "a"),
    (25, "語" * 39_999, "a"),
    (26, "\n", "a"),
    (27, f"..{SENTENCES}...", "a"),
    (28, f"..{SENTENCES}...".replace(". ", ".\x0b"), "a"),
    (29, f"..{SENTENCES}..", "a"),
    (30, "a\x1c\x85b", "a"),
    (31, "a b", "a"),
]


def normalize_whitespace(text: str | None) -> str:
    return re.sub("[ \t-\r]+", " ", text or "")


def reference_exact_dedup(docs: list[tuple]) -> Counter:
    ids_by_digest = defaultdict(list)
    expected = Counter()
    for doc_id, text, *_ in sorted(docs, key=lambda doc: (doc[0] is None, doc[0] or 0)):
        ids_by_digest[
            hashlib.sha256(normalize_whitespace(text).encode()).hexdigest()
        ].append(doc_id)
    for digest, ids in ids_by_digest.items():
        expected.update(
            (doc_id, ids[0], len(ids), index == 0, digest)
            for index, doc_id in enumerate(ids)
        )
    return expected


def test_chunk_based_dedup_matches_full_text_hashing_on_edge_cases(spark):
    assert collect_multiset(
        exact_dedup.find_exact_duplicates(documents(spark, DOCS))
    ) == reference_exact_dedup(DOCS)


def test_keeps_one_unmodified_row_per_text(spark):
    docs = documents(spark, DOCS)
    deduped_df = exact_dedup.drop_exact_duplicates(docs)
    rows = collect_multiset(deduped_df)
    assert deduped_df.columns == docs.columns and rows <= collect_multiset(docs)
    assert Counter(row[0] for row in rows.elements()) == Counter(
        row[0] for row in reference_exact_dedup(DOCS) if row[3]
    )


def test_chunk_ids_are_widened_on_hash_collision(spark):
    docs = [(doc_id, prose(doc_id % 400, 1)) for doc_id in range(500)]
    assert (
        exact_dedup.find_collision_free_id_bytes(documents(spark, docs), id_bytes=1) > 1
    )
    assert collect_multiset(
        exact_dedup.find_exact_duplicates(documents(spark, docs), id_bytes=1)
    ) == reference_exact_dedup(docs)


def test_recipes_and_chunk_store_reconstruct_normalized_texts(spark):
    docs = documents(spark, DOCS)
    store = {
        bytes(row.chunk_id): row.chunk
        for row in exact_dedup.build_chunk_store(docs).collect()
    }
    restored = [
        "".join(store[bytes(chunk_id)] for chunk_id in row.recipe)
        for row in exact_dedup.recipes(docs).collect()
    ]
    assert sorted(restored) == sorted(normalize_whitespace(text) for _, text, _ in DOCS)
    assert max(map(len, store.values())) == exact_dedup.MAX_CHUNK_CHARS


@pytest.mark.parametrize(
    "text", [TEXT, SENTENCES], ids=["one long sentence", "many sentences"]
)
def test_edit_changes_only_nearby_chunks(spark, text):
    docs = documents(
        spark, [(1, text), (2, "new opening words " + replace_words(text, 1, seed=0))]
    )
    first_ids, second_ids = (
        set(map(bytes, row.recipe))
        for row in exact_dedup.recipes(docs, chunk_words=32).collect()
    )
    assert len(first_ids) > 50 and len(first_ids - second_ids) <= 4


def test_empty_input_returns_no_duplicates(spark):
    assert exact_dedup.find_exact_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, data_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(queries.EXACT_DUPLICATES_SQL).to_arrow_table()
    assert_same_rows(queries.exact_duplicates(spark, data_dir).toArrow(), expected)
