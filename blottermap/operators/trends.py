"""Offense totals over time, by category and by neighborhood. ``mart`` is the neighborhood mart."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blottermap.functions.dates import iso_month, month_number
from blottermap.functions.measures import offense_total, percent_change
from blottermap.functions.parsing import parse_month_label
from blottermap.operators.filters import (
    NO_FILTERS,
    Filters,
    filter_hour_month,
    filter_report_month,
)
from blottermap.operators.relational import drop_null_rows, rank_rows
from blottermap.storage.scratch import checkpoint

TOP_NEIGHBORHOODS = 15


def list_neighborhoods(mart: DataFrame) -> DataFrame:
    return mart.select("neighborhood").dropna().distinct().orderBy("neighborhood")


def list_categories(mart: DataFrame) -> DataFrame:
    return (
        mart.select("offense_category").dropna().distinct().orderBy("offense_category")
    )


def month_range(mart: DataFrame) -> DataFrame:
    """Return a single row with the earliest and latest report month."""
    return mart.select(
        iso_month(F.min("report_month")).alias("min_month"),
        iso_month(F.max("report_month")).alias("max_month"),
    )


def filter_options(mart: DataFrame) -> DataFrame:
    """Return all filter options with their menu sort order, scanning the mart once."""
    options = mart.select(
        "neighborhood",
        F.col("offense_category").alias("category"),
        iso_month("report_month").alias("month"),
    ).unpivot([], None, "kind", "choice")
    options = checkpoint(options.dropna().distinct())
    ranked_df = rank_rows(options.filter("kind != 'month'"), "choice", within=["kind"])
    months = (
        options.filter("kind = 'month'")
        .selectExpr(
            "1 as sort_no", "min(choice) as min_month", "max(choice) as max_month"
        )
        .unpivot("sort_no", None, "kind", "choice")
    )
    return (
        ranked_df.selectExpr("kind", "int(rank) as sort_no", "choice")
        .unionByName(months)
        .orderBy("kind", "sort_no")
    )


def trend(mart: DataFrame, filters: Filters = NO_FILTERS) -> DataFrame:
    """Sum offenses by report month label, in month order. Different spellings of a month produce separate rows."""
    return (
        filter_report_month(mart, filters)
        .groupBy(
            iso_month("report_month").alias("month"),
            F.col("report_month_year").alias("month_label"),
        )
        .agg(offense_total().alias("total"))
        .orderBy(F.asc_nulls_last("month"), "month_label")
    )


def by_category(mart: DataFrame, filters: Filters = NO_FILTERS) -> DataFrame:
    """Sum offenses by category, largest total first."""
    totals = (
        _filter_categorized_rows(mart, filters)
        .groupBy("category")
        .agg(offense_total().alias("total"))
    )
    return totals.orderBy(F.desc("total"), "category")


def category_by_year(mart: DataFrame, filters: Filters = NO_FILTERS) -> DataFrame:
    """Sum offenses by report year and category. Unparseable month labels are grouped under a null year."""
    return (
        _filter_categorized_rows(mart, filters)
        .groupBy(F.year("report_month").alias("year"), "category")
        .agg(offense_total().alias("total"))
        .orderBy(F.asc_nulls_last("year"), F.desc("total"), "category")
    )


def top_neighborhoods(
    mart: DataFrame, filters: Filters = NO_FILTERS, k: int = TOP_NEIGHBORHOODS
) -> DataFrame:
    """Return the top ``k`` neighborhoods by offense total, breaking ties by name."""
    totals = (
        filter_report_month(mart, filters)
        .groupBy("neighborhood")
        .agg((-offense_total()).alias("negated"))
    )
    return (
        totals.filter("neighborhood is not null")
        .orderBy("negated", "neighborhood")
        .limit(k)
        .select(
            F.posexplode(
                F.sort_array(F.collect_list(F.struct("negated", "neighborhood")))
            )
        )
        .selectExpr("col.neighborhood", "-col.negated as total", "pos + 1 as rank_no")
    )


def by_hour(hourly_rollup: DataFrame, filters: Filters = NO_FILTERS) -> DataFrame:
    """Sum offenses by hour of day."""
    return (
        filter_hour_month(hourly_rollup, filters)
        .groupBy(F.col("occur_hour").alias("hour"))
        .agg(offense_total().alias("total"))
        .orderBy("hour")
    )


def freshness(offenses: DataFrame) -> DataFrame:
    """Return a single row with the raw table's last load time, latest report month and row count."""
    stats = offenses.groupBy("report_month_year").agg(
        F.max("_loaded_at").alias("loaded"), F.count("*").alias("rows")
    )
    return stats.select(
        F.max("loaded").alias("last_refreshed"),
        F.max(parse_month_label(F.col("report_month_year"))).alias("data_through"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("total_rows"),
    )


def mart_summary(mart: DataFrame) -> DataFrame:
    """Return the mart's row count and alphabetically last month label, for legacy clients.

    Use ``freshness`` for the chronologically latest month.
    """
    return mart.select(
        F.count("*").alias("mart_rows"),
        F.max("report_month_year").alias("latest_report_month_year"),
    )


def trend_kpis(mart: DataFrame, filters: Filters = NO_FILTERS) -> DataFrame:
    """Compute monthly totals with month-over-month and year-over-year percent change."""
    # Explode each row into its own month and the months 1 and 12 later to avoid an unpartitioned window.
    filtered_df = drop_null_rows(filter_report_month(mart, filters), "report_month")
    exploded_df = filtered_df.withColumn("months_back", F.explode(F.lit([0, 1, 12])))
    total, prev_month_total, prev_year_total = (
        F.sum(F.when(F.col("months_back") == offset, F.col("offense_count")))
        for offset in (0, 1, 12)
    )
    return (
        exploded_df.groupBy(
            iso_month(F.add_months("report_month", "months_back")).alias("month")
        )
        .agg(
            total.alias("total"),
            percent_change(total, prev_month_total).alias("mom_pct"),
            percent_change(total, prev_year_total).alias("yoy_pct"),
        )
        .filter("total is not null")
        .orderBy("month")
    )


def neighborhood_kpis(mart: DataFrame) -> DataFrame:
    """Compute the ``trend_kpis`` metrics and the trailing 12-month total per neighborhood and category."""
    group_cols = ["neighborhood", "offense_category", "report_month"]
    window = Window.partitionBy("neighborhood", "offense_category").orderBy(
        month_number("report_month")
    )
    prev_month_total, prev_year_total, trailing_total = (
        F.sum("total").over(window.rangeBetween(*bounds))
        for bounds in ((-1, -1), (-12, -12), (-11, 0))
    )
    return (
        drop_null_rows(mart, *group_cols)
        .groupBy(group_cols)
        .agg(offense_total().alias("total"))
        .select(
            "*",
            percent_change(F.col("total"), prev_month_total).alias("mom_pct"),
            percent_change(F.col("total"), prev_year_total).alias("yoy_pct"),
            trailing_total.alias("trailing_12_total"),
        )
    )


def filter_cube(mart: DataFrame) -> DataFrame:
    """Build a cube of totals by month, neighborhood and category. Grouping flags distinguish subtotals from nulls."""
    flags = {
        "report_month": "by_month",
        "neighborhood": "by_neighborhood",
        "offense_category": "by_category",
    }
    return (
        mart.cube(*flags)
        .agg(
            offense_total().alias("total"),
            *((F.grouping(name) == 0).alias(flag) for name, flag in flags.items())
        )
        .select(*flags.values(), *flags, "total")
    )


def _filter_categorized_rows(mart: DataFrame, filters: Filters) -> DataFrame:
    filtered_df = filter_report_month(mart, filters).filter(
        "offense_category is not null"
    )
    return filtered_df.withColumnRenamed("offense_category", "category")
