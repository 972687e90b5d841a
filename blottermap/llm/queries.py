"""Predefined queries that each run one operator with default settings on a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blottermap.llm import (
    exact_dedup,
    html_extraction,
    mixing,
    near_dedup,
    packing,
    quality_rules,
    token_files,
)
from blottermap.llm.corpus import read_table
from blottermap.llm.tokenizing import Vocabulary
from blottermap.llm.url_filter import ALLOW, BLOCK, filter_urls
from blottermap.storage.scratch import new_scratch_path

URL_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}

# DuckDB reference query for ``exact_duplicates`` that compares full texts.
EXACT_DUPLICATES_SQL = r"""
SELECT doc_id,
       min(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       doc_id = min(doc_id) OVER same_text AS kept,
       sha256(normalized) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normalized FROM documents)
WINDOW same_text AS (PARTITION BY normalized)
"""


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to bit-packed token files, then read back each document's position and checksum."""
    path = new_scratch_path(spark, "token-files")
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), path, Vocabulary.load()
    )
    tokenized_docs = token_files.read_token_files(spark, path)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the retained document in its exact-duplicate group."""
    return exact_dedup.find_exact_duplicates(read_table(spark, data_dir, "documents"))


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics, failure bitmask, and base and current policy decisions."""
    metrics = quality_rules.write_quality_metrics(
        read_table(spark, data_dir, "documents")
    )
    base_failed = ~quality_rules.BASE_POLICY.keeps(F.col("failure_bits"))
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    decision_cols = (
        base_failed.alias("base_failed"),
        "kept",
        "failure_bits",
        "policy_version",
    )
    return quality_rules.apply_policy(metrics).select(
        "doc_id", *metric_cols, *decision_cols
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its source's target and the number of words it contributes to the mix."""
    plan = mixing.plan_mix(read_table(spark, data_dir, "documents"))
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies as taken",
        "source",
        "copies",
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on a sample of pages labeled by their HTML landmarks."""
    pages = read_table(spark, data_dir, "pages")
    weights = html_extraction.fit_weights(html_extraction.label_by_landmarks(pages))
    return html_extraction.extract_main_text(pages, weights)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to models trained on the URLs they match."""
    return filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its near-duplicate cluster."""
    return near_dedup.find_near_duplicates(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece with its checksum and position in a training sequence."""
    pieces = packing.split_documents(
        read_table(spark, data_dir, "documents"), Vocabulary.load()
    )
    return packing.assign_pieces_to_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )
