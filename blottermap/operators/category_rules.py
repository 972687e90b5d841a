"""Mine association rules for offense categories that co-occur in a case, using MLlib's parallel FP-growth."""

from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blottermap.operators.relational import drop_null_rows
from blottermap.storage.scratch import write_scratch_table

MIN_CASES = 5
CASES_PER_OCCURRENCE = 10_000


def case_category_rules(
    staged: DataFrame,
    min_cases: int = MIN_CASES,
    cases_per_occurrence: int = CASES_PER_OCCURRENCE,
) -> DataFrame:
    """Return one rule per item of each frequent itemset of two or more categories, with that item as the consequent.

    An itemset is frequent if it occurs in at least ``min_cases`` cases and at least one in ``cases_per_occurrence``.
    ``confidence`` is the fraction of cases with the antecedent that also contain the consequent, and ``lift`` is the
    confidence divided by the consequent's support.
    """
    categorized = drop_null_rows(staged, "case_number", "offense_category")
    baskets = categorized.groupBy("case_number").agg(
        F.collect_set("offense_category").alias("items")
    )
    cases = write_scratch_table(baskets.select("items"), "cases")
    n_cases = cases.count()
    min_support_count = max(min_cases, ceil(n_cases / cases_per_occurrence), 1)
    # FP-growth rounds up when converting minSupport back to a count, so subtract 0.5 to absorb floating-point error.
    fp_growth = FPGrowth(
        minSupport=min((min_support_count - 0.5) / max(n_cases, 1), 1.0),
        minConfidence=0.0,
    )
    rules = fp_growth.fit(cases).associationRules.select(
        F.sort_array("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        F.round(F.col("support") * n_cases).cast("bigint").alias("case_count"),
        "confidence",
        "lift",
    )
    return rules.filter(F.col("case_count") >= min_support_count)
