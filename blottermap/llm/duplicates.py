"""Select the canonical row of each duplicate group, independent of how duplicates were detected."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blottermap.llm.corpus import replicate_rows
from blottermap.operators.relational import join_around_hot_keys
from blottermap.storage.scratch import write_scratch_table


def dedup_sort_key() -> Column:
    """Return the sort key whose minimum is retained: smallest ``doc_id``, nulls last, with a unique tiebreaker."""
    return F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", "row_key", "row_no")


def with_dedup_decisions(df: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept``, given the ``keeper`` and ``group_size`` of each key."""
    duplicate_groups = write_scratch_table(
        groups.filter("group_size > 1").select(key, "keeper", "group_size"),
        "duplicates",
    )
    canonical_row = F.coalesce("keeper", dedup_sort_key())
    return join_around_hot_keys(df, duplicate_groups.hint("merge"), [key]).withColumns(
        {
            "keep_id": canonical_row["doc_id"],
            "group_size": F.coalesce("group_size", F.lit(1)),
            "kept": canonical_row["row_no"] == F.col("row_no"),
        }
    )


def filter_retained_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    return replicate_rows(
        docs, decisions.select("row_key", F.col("kept").cast("int").alias("copies"))
    )
