import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from blottermap.llm import quality_rules, queries
from blottermap.llm.quality_rules import (
    BASE_POLICY,
    RULE_BITS,
    CURRENT_POLICY,
    build_rule_mask,
)
from blottermap.llm.text_measures import compute_text_metrics
from tests.llm.samples import EDGE_CASE_DOCUMENTS, collect_multiset, documents, prose

FRAGMENTS = [*"ab#😀\u00a0\x1c\x85", "a ", "b ", "a\n", *" \t\n\x0b\x0c\r"]
LINES = [prose(seed, 10) for seed in range(10)]
CLEAN_TEXT = "\n".join(LINES)

# Synthetic texts with deliberate quality defects, mapped to the rules they fail.
EXPECTED_FAILURES = {
    CLEAN_TEXT: [],
    prose(0, 50): [],
    prose(0, 49): ["too_short"],
    f"{CLEAN_TEXT} {CLEAN_TEXT}".replace("\n", " "): ["repeated_words"],
    CLEAN_TEXT + "\nmenu" * 6: ["repeated_lines"],
    CLEAN_TEXT.replace(" ", "# ", 11): ["symbols"],
    CLEAN_TEXT.replace(" ", " - ", 40): ["few_letters"],
    CLEAN_TEXT.replace(" ", "x" * 12 + " "): ["odd_word_length"],
    CLEAN_TEXT.upper(): ["capitals"],
    CLEAN_TEXT.replace("é", "\ufffd"): ["broken_encoding"],
    CLEAN_TEXT.replace(" ", "! ", 20): ["exclamations"],
    CLEAN_TEXT.replace(" ", "123 "): ["digits"],
    "\n".join(f"- {line}..." for line in LINES): ["bullet_lines", "ellipsis_lines"],
}


def reference_base_metrics(text: str) -> tuple:
    words = re.findall("[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search("[^ \t-\r]", line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_dup_lines = sum(line in lines[:index] for index, line in enumerate(lines))
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        n_dup_lines,
        len(repeated),
    )


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("quality") / "ledger"
    return quality_rules.write_quality_metrics(
        documents(spark, list(enumerate(EXPECTED_FAILURES))), str(path)
    )


@given(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join))
def test_text_metrics_match_reference(text):
    assert compute_text_metrics(text)[:5] == reference_base_metrics(text)


def test_each_rule_sets_its_own_bit(ledger):
    expected = {
        doc_id: build_rule_mask(*rules)
        for doc_id, rules in enumerate(EXPECTED_FAILURES.values())
    }
    assert dict(ledger.select("doc_id", "failure_bits").collect()) == expected
    assert {rule for rules in EXPECTED_FAILURES.values() for rule in rules} == set(
        RULE_BITS
    )


def test_applies_and_compares_policies_using_only_stored_metrics(ledger):
    assert sorted(
        row.doc_id
        for row in quality_rules.apply_policy(ledger).filter("kept").collect()
    ) == [0, 1, 10, 11]
    comparison_df = quality_rules.compare_policies(ledger, BASE_POLICY, CURRENT_POLICY)
    counts = set(collect_multiset(comparison_df, "kept_before", "kept_after", "n_docs"))
    assert counts == {(True, True, 4), (True, False, 7), (False, False, 2)}


def test_ablation_counts_documents_rejected_by_only_one_rule(ledger):
    rule_stats = {row.rule: row for row in quality_rules.ablate_rules(ledger).collect()}
    assert {row.failed_docs for row in rule_stats.values()} == {1}
    assert {rule for rule, row in rule_stats.items() if not row.recovered_docs} == {
        "exclamations",
        "digits",
    }
    assert rule_stats["too_short"].recovered_words == 49
    assert (
        rule_stats["bullet_lines"].implies
        == rule_stats["bullet_lines"].fails_with
        == RULE_BITS["ellipsis_lines"]
    )


def test_metrics_and_filter_handle_edge_case_documents(spark):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
    metrics = Counter(
        tuple(row[:6]) for row in quality_rules.write_quality_metrics(docs_df).collect()
    )
    assert metrics == Counter(
        (doc_id, *reference_base_metrics(text or ""))
        for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    )
    filtered_df = quality_rules.drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_multiset(filtered_df) == Counter(
        row
        for row in collect_multiset(docs_df).elements()
        if reference_base_metrics(row[1] or "")[0] >= 50
    )


def test_filter_evaluates_metrics_udf_once(spark):
    plan = (
        quality_rules.drop_low_quality(documents(spark, EDGE_CASE_DOCUMENTS))
        ._jdf.queryExecution()
        .sparkPlan()
        .toString()
    )
    assert plan.count("ArrowEvalPython") == 1


def test_empty_input_returns_no_metrics(spark):
    metrics_df = quality_rules.write_quality_metrics(documents(spark, []))
    assert (
        metrics_df.collect() == quality_rules.ablate_rules(metrics_df).collect() == []
    )


def test_query_agrees_with_quality_labels(spark, data_dir):
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    }
    rows = queries.quality_ledger(spark, data_dir).collect()
    assert all(
        row.base_failed == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words)
        for row in rows
    )
    assert not any(row.kept and row.base_failed for row in rows)
    matches = [
        row.kept == labels[row.doc_id]
        for row in rows
        if row.doc_id in labels and row.n_words >= 50
    ]
    assert sum(matches) >= 0.99 * len(matches)
