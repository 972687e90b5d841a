"""Change detection and upserts for downloaded cases, plus summaries of reloaded duplicates and zone reassignments."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blottermap.functions.measures import offense_total
from blottermap.functions.parsing import clean_text, label_year
from blottermap.operators.relational import (
    ProfiledKeys,
    join_around_hot_keys,
    sampled_keys,
    union_all,
)
from blottermap.operators.staging import OFFENSE_PARSERS
from blottermap.operators.zoning import ZoneGrid, assign_zones
from blottermap.schemas import OFFENSE_FIELDS

CASE_KEY_COLUMNS = ("_case",)


def case_key() -> Column:
    """Return the case key of a raw row, or null if the row has no case number."""
    return clean_text(F.col("case_number"))


def record_digest() -> Column:
    """Return the SHA-256 of a row's raw fields, to shuffle or store instead. Null and "" hash differently."""
    return F.unhex(F.sha2(F.to_json(F.array(*OFFENSE_FIELDS)), 256))


def detect_case_changes(
    stored: DataFrame, downloaded: DataFrame, years: Collection[str]
) -> DataFrame:
    """Return the cases added, withdrawn or corrected by a download of ``years``.

    Both sides are compared by row count per distinct record. This ignores row order, accounts for duplicates
    and avoids collecting a case's rows into a list.
    """
    rows = union_all(
        [
            stored.withColumn("is_new", F.lit(False)),
            downloaded.withColumn("is_new", F.lit(True)),
        ]
    )
    record_counts = (
        rows.filter(
            label_year(F.col("report_month_year")).isin(list(years))
            & case_key().isNotNull()
        )
        .groupBy(case_key().alias("case_number"), record_digest())
        .agg(F.expr("count_if(not is_new) as old"), F.expr("count_if(is_new) as new"))
    )
    change_kind = "case when old_rows = 0 then 'added' when new_rows = 0 then 'withdrawn' else 'corrected' end"
    return (
        record_counts.groupBy("case_number")
        .agg(
            F.expr("sum(old) as old_rows"),
            F.expr("sum(new) as new_rows"),
            F.expr("bool_or(old != new) as differs"),
        )
        .filter("differs")
        .selectExpr(
            "case_number", f"{change_kind} as change_kind", "old_rows", "new_rows"
        )
    )


def latest_case_loads(downloaded: DataFrame) -> DataFrame:
    """Return each downloaded ``_case`` with its most recent load timestamp as ``_latest``.

    Hints a sort-merge join, because the result is many times larger in memory than Spark's file-based estimate.
    """
    cases = downloaded.groupBy(case_key().alias("_case")).agg(
        F.max("_loaded_at").alias("_latest")
    )
    return cases.filter("_case is not null").hint("merge")


def profile_case_keys(stored: DataFrame, downloaded: DataFrame) -> ProfiledKeys:
    """Profile the join keys once, so ``get_rows_to_replace`` and ``merge_cases`` don't each sample the stored rows."""
    rows = union_all([stored, downloaded.filter(case_key().isNotNull())])
    return sampled_keys(rows.withColumn("_case", case_key()), CASE_KEY_COLUMNS)


def get_rows_to_replace(
    stored: DataFrame,
    latest_loads: DataFrame,
    keys: Sequence[str] | ProfiledKeys = CASE_KEY_COLUMNS,
) -> DataFrame:
    """Return the stored rows that ``merge_cases`` would replace."""
    return join_around_hot_keys(
        stored.withColumn("_case", case_key()), latest_loads, keys, "left_semi"
    ).drop("_case")


def merge_cases(
    stored: DataFrame,
    downloaded: DataFrame,
    latest_loads: DataFrame,
    keys: Sequence[str] | ProfiledKeys = CASE_KEY_COLUMNS,
) -> DataFrame:
    """Upsert each downloaded case with the rows from its latest load, keeping all other stored rows."""
    incoming = downloaded.filter(case_key().isNotNull()).select(
        *stored.columns, F.col("_loaded_at").alias("_run")
    )
    candidates = union_all([stored, incoming]).withColumn("_case", case_key())
    return (
        join_around_hot_keys(candidates, latest_loads, keys)
        .filter("_run <=> _latest")
        .select(stored.columns)
    )


def summarize_reloaded_duplicates(offenses: DataFrame, grid: ZoneGrid) -> DataFrame:
    """Count rows duplicated by a later load, and the resulting overcount in each monthly mart, per raw month label.

    Records are compared by digest. Only those with reloaded duplicates are parsed and assigned a zone, once each.
    """
    required_columns = [
        "report_month_year",
        "offense_count",
        "open_data_lat",
        "open_data_lon",
        "occur_date",
        "report_date",
    ]
    load_counts = offenses.groupBy(
        record_digest().alias("record"), *required_columns, "_loaded_at"
    ).count()
    record_counts = load_counts.groupBy("record", *required_columns).agg(
        F.sum("count").alias("rows"),
        (F.sum("count") - F.max_by("count", "_loaded_at")).alias("piled"),
    )
    duplicate_count = F.col("piled")
    parsed = {
        name: F.when(duplicate_count > 0, OFFENSE_PARSERS[name](F.col(name)))
        for name in required_columns
    }
    zoned = assign_zones(
        record_counts.withColumn("label", F.col("report_month_year")).withColumns(
            parsed
        ),
        grid,
    )

    def sum_overcount(mart_predicate: str) -> Column:
        return F.coalesce(
            F.sum(
                F.when(F.expr(mart_predicate), duplicate_count * F.col("offense_count"))
            ),
            F.lit(0),
        )

    return zoned.groupBy(F.col("label").alias("report_month_year")).agg(
        F.sum("rows").alias("row_count"),
        F.sum(duplicate_count).alias("piled_rows"),
        F.count_if(duplicate_count > 0).alias("piled_records"),
        sum_overcount("report_month_year is not null").alias(
            "neighborhood_mart_excess"
        ),
        sum_overcount(
            "zcta is not null and coalesce(occur_date, report_date) is not null"
        ).alias("zone_mart_excess"),
    )


def summarize_zone_reassignments(
    staged: DataFrame, old_grid: ZoneGrid, new_grid: ZoneGrid
) -> DataFrame:
    """Return row counts and totals per (old zone, new zone) pair. Each distinct point is looked up once per grid."""
    points = staged.groupBy("open_data_lon", "open_data_lat").agg(
        F.count("*").alias("row_count"), offense_total().alias("total")
    )
    zoned = assign_zones(
        assign_zones(points, old_grid, output="old_zcta"), new_grid, output="new_zcta"
    )
    return zoned.groupBy("old_zcta", "new_zcta").agg(
        F.sum("row_count").alias("row_count"), F.sum("total").alias("total")
    )
