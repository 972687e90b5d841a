"""Rule-based quality filtering backed by a per-document metrics table.

Text metrics and rules are evaluated once. The table holds the metrics and a bitmask of failed rules, and is small
enough to store alongside the corpus. Policies and analyses such as rule ablation then use the bitmask, not the text.
Several thresholds follow Rae et al., "Scaling Language Models" (2021), appendix A.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blottermap.llm.corpus import string_or_empty
from blottermap.llm.text_measures import TextMetrics, text_metrics_struct
from blottermap.operators.relational import with_pushdown_barrier
from blottermap.storage.scratch import new_scratch_path

# Failure condition for each rule. A rule's position determines its bit in persisted metrics tables, so append new rules
# at the end and never change existing ones.
RULES = {
    "too_short": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "repeated_lines": "n_dup_lines > 3 and 100 * n_dup_lines > 30 * n_lines",
    "symbols": "100 * n_symbols > 10 * n_words",
    "few_letters": "100 * n_letter_words < 80 * n_words",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 12 * n_words",
    "capitals": "100 * n_capital_words > 30 * n_words",
    "broken_encoding": "100 * n_broken_chars > word_chars",
    "exclamations": "100 * n_exclamations > 10 * n_words",
    "digits": "100 * n_digits > 25 * word_chars",
    "bullet_lines": "100 * n_bullet_lines > 90 * n_lines",
    "ellipsis_lines": "100 * n_ellipsis_lines > 30 * n_lines",
}
RULE_BITS = {rule: 1 << position for position, rule in enumerate(RULES)}


def build_rule_mask(*rules: str) -> int:
    return sum(RULE_BITS[rule] for rule in set(rules))


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects a document that fails any ``hard`` rule, or more than ``tolerated`` of the ``soft`` rules."""

    version: int
    hard: int
    soft: int = 0
    tolerated: int = 0

    def keeps(self, failure_bits: Column) -> Column:
        soft_failures = F.bit_count(failure_bits.bitwiseAND(self.soft))
        return (failure_bits.bitwiseAND(self.hard) == 0) & (
            soft_failures <= self.tolerated
        )


BASE_POLICY = QualityPolicy(
    version=1, hard=build_rule_mask("too_short", "repeated_words")
)
CURRENT_POLICY = QualityPolicy(
    version=2,
    hard=BASE_POLICY.hard
    | build_rule_mask(
        "repeated_lines",
        "symbols",
        "few_letters",
        "odd_word_length",
        "capitals",
        "broken_encoding",
    ),
    soft=build_rule_mask("exclamations", "digits", "bullet_lines", "ellipsis_lines"),
    tolerated=1,
)


def write_quality_metrics(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write and return each row's ``doc_id``, ``TextMetrics`` and ``failure_bits``, using a scratch path by default.

    Metrics cover the full text. Null or empty text has all-zero metrics and fails ``too_short``. Duplicate rows and
    null IDs each produce a result, extra columns may have any name, and empty input returns an empty table.
    """
    path = path or new_scratch_path(docs.sparkSession, "quality-ledger")
    metrics = _evaluate_rules(docs, F.col("doc_id"))
    metrics.write.parquet(path)
    return docs.sparkSession.read.schema(metrics.schema).parquet(path)


def apply_policy(
    metrics: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add the ``kept`` flag and the ``policy_version`` that produced it."""
    return metrics.withColumns(
        {
            "kept": policy.keeps(F.col("failure_bits")),
            "policy_version": F.lit(policy.version),
        }
    )


def drop_low_quality(
    docs: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Return the rows that pass the policy, preserving all columns. Requires no shuffle."""
    evaluated = with_pushdown_barrier(
        _evaluate_rules(docs, F.struct("*").alias("row")), "failure_bits"
    )
    return apply_policy(evaluated, policy).filter("kept").select("row.*")


def ablate_rules(
    metrics: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Count each rule's failing documents, and the documents and words recovered by removing it from the policy.

    Among documents that fail a rule, ``fails_with`` is the bitmask of other rules failed by any of them, and
    ``implies`` is the bitmask of those failed by all of them. Empty input returns no rows.
    """
    failure_bits = F.col("failure_bits")
    rule_bit = F.col("bit")
    rules = F.array(
        *(
            F.struct(F.lit(rule).alias("rule"), F.lit(value).alias("bit"))
            for rule, value in RULE_BITS.items()
        )
    )
    fails_rule = failure_bits.bitwiseAND(rule_bit) != 0
    other_failures = failure_bits.bitwiseAND(F.bitwise_not(rule_bit))
    is_recovered = policy.keeps(other_failures) & ~policy.keeps(failure_bits)
    return (
        _aggregate_by_failure_bits(metrics)
        .select("*", F.inline(rules))
        .groupBy("rule", "bit")
        .agg(
            F.sum(F.when(fails_rule, F.col("n_docs")).otherwise(0)).alias(
                "failed_docs"
            ),
            F.sum(F.when(is_recovered, F.col("n_docs")).otherwise(0)).alias(
                "recovered_docs"
            ),
            F.sum(F.when(is_recovered, F.col("n_words")).otherwise(0)).alias(
                "recovered_words"
            ),
            F.bit_or(F.when(fails_rule, other_failures)).alias("fails_with"),
            F.bit_and(F.when(fails_rule, other_failures)).alias("implies"),
        )
    )


def compare_policies(
    metrics: DataFrame, before: QualityPolicy, after: QualityPolicy
) -> DataFrame:
    """Count documents and words grouped by the two policies' decisions, ``kept_before`` and ``kept_after``."""
    failure_bits = F.col("failure_bits")
    decisions = before.keeps(failure_bits).alias("kept_before"), after.keeps(
        failure_bits
    ).alias("kept_after")
    sums = (F.sum(name).alias(name) for name in ("n_docs", "n_words"))
    return _aggregate_by_failure_bits(metrics).groupBy(*decisions).agg(*sums)


def _evaluate_rules(docs: DataFrame, passthrough_col: Column) -> DataFrame:
    metrics = docs.select(
        passthrough_col, text_metrics_struct(string_or_empty("text")).alias("measures")
    )
    flattened = metrics.select(
        metrics.columns[0], *(f"measures.{name}" for name in TextMetrics._fields)
    )
    failure_bits = sum(
        F.when(F.expr(condition), RULE_BITS[rule]).otherwise(0)
        for rule, condition in RULES.items()
    )
    return flattened.withColumn("failure_bits", failure_bits.cast("long"))


def _aggregate_by_failure_bits(metrics: DataFrame) -> DataFrame:
    return metrics.groupBy("failure_bits").agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
