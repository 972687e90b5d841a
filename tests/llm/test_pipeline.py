from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    collect_multiset,
    documents,
    replace_words,
    prose,
)

SMALLEST, LARGEST = -(2**63), 2**63 - 1

# IDs of the edge-case documents retained by each filter.
RETAINED_EDGE_CASE_IDS = {
    "quality_rules": [5, 5, 5, None, None, LARGEST],
    "exact_dedup": [1, 3, 4, 5, 5, None, SMALLEST, LARGEST, 7],
    "near_dedup": [1, 4, 5, 5, None, SMALLEST, LARGEST, 7],
}


def run_stages(spark, docs_df, work_dir):
    """Run the pipeline, round-tripping each stage's output through Parquet, and return the rows by stage."""
    columns, results = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        stage(spark, docs_df, str(work_dir)).write.parquet(str(work_dir / name))
        docs_df = spark.read.parquet(str(work_dir / name))
        results[name] = docs_df.collect()
    return results


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, encode):
    text = prose("original", 300)
    variants = [
        (10, text, "a"),
        (11, text.replace(" ", "\t"), "b"),
        (12, replace_words(text, 2, 0), "b"),
        (13, text.upper()),
    ]
    results = run_stages(
        spark, documents(spark, EDGE_CASE_DOCUMENTS + variants), tmp_path
    )
    id_counts = {
        name: Counter(row.doc_id for row in rows) for name, rows in results.items()
    }

    assert id_counts["quality_rules"] == {
        5: 3,
        None: 2,
        LARGEST: 1,
        10: 1,
        11: 1,
        12: 1,
    }
    assert id_counts["exact_dedup"] == {5: 2, None: 1, LARGEST: 1, 10: 1, 12: 1}
    assert id_counts["near_dedup"] == {5: 2, None: 1, LARGEST: 1, 10: 1}
    assert (
        set(results["mix_sources"]) == set(results["near_dedup"])
        and id_counts["mix_sources"][5] == 4
    )
    n_tokens = sum(len(encode(row.text)) + 1 for row in results["mix_sources"])
    assert sum(row.length for row in results["pack_sequences"]) == n_tokens


def test_all_stages_handle_empty_input(spark, tmp_path):
    assert not any(run_stages(spark, documents(spark, []), tmp_path).values())


@pytest.mark.parametrize("name", RETAINED_EDGE_CASE_IDS)
def test_filter_handles_edge_case_rows_with_map_and_variant_columns(spark, name):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
    unhashable_cols = {
        "tags": F.create_map(F.lit("from"), "source"),
        "details": F.parse_json(F.lit("[1]")),
    }
    filtered_df = dict(corpus_pipeline.STAGES)[name](
        spark, docs_df.withColumns(unhashable_cols), ""
    )
    rows = collect_multiset(
        filtered_df.filter(F.col("tags")["from"].eqNullSafe(F.col("source"))).drop(
            *unhashable_cols
        )
    )
    assert filtered_df.columns == [
        *docs_df.columns,
        *unhashable_cols,
    ] and rows <= collect_multiset(docs_df)
    assert Counter(row[0] for row in rows.elements()) == Counter(
        RETAINED_EDGE_CASE_IDS[name]
    )


def test_cli_writes_densely_packed_sequences(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    corpus_pipeline.main([small_dir, str(tmp_path / "sequences")])
    lengths = [
        len(row.ids) // 4
        for row in spark.read.parquet(str(tmp_path / "sequences")).collect()
    ]
    assert max(lengths) == 1024 and sum(lengths) > 0.95 * 1024 * len(lengths)
