"""Batch evaluation of dashboard queries for a table of filter sets.

Testing every filter set against every mart row would be a cross join. Instead:

1. Filter sets are deduplicated by *filter key* (``FILTER_KEY``).
2. The mart is pre-aggregated for four grouping sets: by neighborhood, by category, by both and by neither. Each
   filter key then matches exactly its own series in an equi-join.
3. Every series is salted with a ``lane`` column, which spreads hot keys over many tasks and leaves the
   result partitioned for the aggregation that follows.
4. Results are joined back to the filter sets with a salted join, since many of them may share one filter key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blottermap.functions.dates import iso_month, month_number
from blottermap.functions.measures import offense_total
from blottermap.functions.parsing import parse_iso_month
from blottermap.operators.filters import filter_zone_month
from blottermap.operators.seasons import correlation, monthly_series, rounded_months
from blottermap.operators.trends import TOP_NEIGHBORHOODS
from blottermap.operators.zone_stats import CENSUS_MEASURES, census_stats, map_figures

# Staged names are never empty, so the empty string is safe to use as a wildcard.
WILDCARD = ""
NAME_FILTER_COLUMNS = ["wanted_neighborhood", "wanted_category"]
FILTER_KEY = [*NAME_FILTER_COLUMNS, "first_month", "last_month"]
JOIN_SALTS = 32

# Month numbers. There is no year 0, so its first month is the sentinel for an unknown month.
UNKNOWN_MONTH = 0
FIRST_MONTH = 12
LAST_MONTH = 10_000 * 12 - 1


def invalid_filter_sets(filter_sets: DataFrame) -> DataFrame:
    """Return the filter sets that are skipped because a bound is not a valid ``YYYY-MM`` month."""
    return filter_sets.filter(~_is_valid())


def filtered_trend(neighborhood_mart: DataFrame, filter_sets: DataFrame) -> DataFrame:
    """Return the total per report month label for each filter set."""
    requests = valid_requests(filter_sets)
    series = (
        _expand_filter_keys(neighborhood_mart)
        .groupBy(
            *NAME_FILTER_COLUMNS,
            F.col("report_month_year").alias("month_label"),
            "report_month",
        )
        .agg(offense_total().alias("total"))
    )
    label_totals = _join_requests_by_month(
        requests, series, "report_month", lane_by="month_label"
    )
    results = label_totals.select(
        *FILTER_KEY, "month_label", iso_month("report_month").alias("month"), "total"
    )
    return join_results_to_requests(results, requests)


def filtered_by_hour(hourly_rollup: DataFrame, filter_sets: DataFrame) -> DataFrame:
    """Return the total per hour of the day for each filter set."""
    requests = valid_requests(filter_sets)
    results = totals_by(requests, hourly_rollup, "month_start", "occur_hour")
    return join_results_to_requests(
        results.withColumnRenamed("occur_hour", "hour"), requests
    )


def filtered_by_category(
    neighborhood_mart: DataFrame, filter_sets: DataFrame
) -> DataFrame:
    """Return the total per category for each filter set."""
    requests = valid_requests(filter_sets)
    results = totals_by(requests, neighborhood_mart, "report_month", "offense_category")
    return join_results_to_requests(
        results.withColumnRenamed("offense_category", "category"), requests
    )


def filtered_top_neighborhoods(
    neighborhood_mart: DataFrame, filter_sets: DataFrame, k: int = TOP_NEIGHBORHOODS
) -> DataFrame:
    """Return the top ``k`` neighborhoods by total for each filter set."""
    requests = valid_requests(filter_sets)
    return join_results_to_requests(
        ranked_neighborhoods(requests, neighborhood_mart, k), requests
    )


def filtered_zone_map(zone_mart: DataFrame, filter_sets: DataFrame) -> DataFrame:
    """Return the map metrics per zone for each filter set."""
    requests = valid_requests(filter_sets)
    yearly_totals = _join_zone_yearly_totals(requests, zone_mart, ["population"])
    return join_results_to_requests(
        map_figures(yearly_totals, *FILTER_KEY, "lane").drop("lane"), requests
    )


def filtered_demographics(zone_mart: DataFrame, filter_sets: DataFrame) -> DataFrame:
    """Return the census chart metrics per zone for each filter set."""
    requests = valid_requests(filter_sets)
    yearly_totals = _join_zone_yearly_totals(requests, zone_mart, CENSUS_MEASURES)
    return join_results_to_requests(
        census_stats(yearly_totals, *FILTER_KEY, "lane").drop("lane"), requests
    )


def filtered_correlation(zone_mart: DataFrame, filter_sets: DataFrame) -> DataFrame:
    """Return the weather correlation for each filter set, including those that match no rows."""
    requests = valid_requests(filter_sets)
    rows = filter_zone_month(zone_mart).filter("month_avg_high_temp_c is not null")
    return join_results_to_requests(
        correlation(join_monthly_series(requests, rows), *FILTER_KEY),
        requests,
        how="left",
    ).fillna({"months": 0})


def filtered_weather_monthly(zone_mart: DataFrame, filter_sets: DataFrame) -> DataFrame:
    """Return monthly totals and weather for each filter set."""
    requests = valid_requests(filter_sets)
    return join_results_to_requests(
        rounded_months(
            join_monthly_series(requests, filter_zone_month(zone_mart)), *FILTER_KEY
        ),
        requests,
    )


def filtered_totals(
    rollup: DataFrame, filter_sets: DataFrame, month_column: str
) -> DataFrame:
    """Return the count and offense total of the matching rollup rows for each filter set."""
    requests = valid_requests(filter_sets)
    monthly_groups = _expand_filter_keys(rollup).groupBy(
        *NAME_FILTER_COLUMNS, month_column
    )
    series = monthly_groups.agg(
        F.count("*").alias("rows"), offense_total().alias("total")
    )
    results = (
        _join_requests_by_month(requests, series, month_column, lane_by=month_column)
        .groupBy(FILTER_KEY)
        .agg(F.sum("rows").alias("mart_rows"), F.sum("total").alias("total"))
    )
    return join_results_to_requests(results, requests, how="left").fillna(
        {"mart_rows": 0, "total": 0}
    )


def _is_valid() -> Column:
    start_valid, end_valid = (
        (F.coalesce(name, F.lit("")) == "") | parse_iso_month(F.col(name)).isNotNull()
        for name in ("start_month", "end_month")
    )
    return start_valid & end_valid


def valid_requests(filter_sets: DataFrame) -> DataFrame:
    """Return the ``filter_id`` and filter key of each valid set. Only sets with no bounds include the unknown month."""
    start, end = (
        month_number(parse_iso_month(F.col(name)))
        for name in ("start_month", "end_month")
    )
    return filter_sets.filter(_is_valid()).select(
        "filter_id",
        F.coalesce("neighborhood", F.lit(WILDCARD)).alias("wanted_neighborhood"),
        F.coalesce("category", F.lit(WILDCARD)).alias("wanted_category"),
        F.coalesce(
            start, F.when(end.isNull(), UNKNOWN_MONTH), F.lit(FIRST_MONTH)
        ).alias("first_month"),
        F.coalesce(end, F.lit(LAST_MONTH)).alias("last_month"),
    )


def _expand_filter_keys(rollup: DataFrame) -> DataFrame:
    """Explode each row into one row per matching pair of neighborhood and category filters (at most four)."""
    for filter_column, source_column in zip(
        NAME_FILTER_COLUMNS, ("neighborhood", "offense_category")
    ):
        rollup = rollup.withColumn(
            filter_column, F.explode(F.array(F.lit(WILDCARD), source_column))
        )
    return rollup.dropna(subset=NAME_FILTER_COLUMNS)


def _join_requests(requests: DataFrame, series: DataFrame, lane_by: str) -> DataFrame:
    """Join each distinct filter key to the series matching its name filters, salted by a hash of ``lane_by``."""
    filter_keys = (
        requests.select(FILTER_KEY).filter("first_month <= last_month").distinct()
    )
    filter_keys = filter_keys.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(JOIN_SALTS - 1)))
    )
    # The join has a high fan-out, so fix the partition count to stop AQE from coalescing its small input partitions.
    n_partitions = series.sparkSession.sparkContext.defaultParallelism
    salted_series = series.withColumn(
        "lane", F.pmod(F.hash(lane_by), F.lit(JOIN_SALTS))
    ).repartition(n_partitions, *NAME_FILTER_COLUMNS, "lane")
    return filter_keys.repartition(n_partitions, *NAME_FILTER_COLUMNS, "lane").join(
        salted_series.hint("merge"), [*NAME_FILTER_COLUMNS, "lane"]
    )


def _with_month_number(df: DataFrame, month_column: str) -> DataFrame:
    return df.withColumn(
        "month_no", F.coalesce(month_number(month_column), F.lit(UNKNOWN_MONTH))
    )


def _join_requests_by_month(
    requests: DataFrame, series: DataFrame, month_column: str, lane_by: str
) -> DataFrame:
    """Join each filter key to the rows of its series that fall within its month range."""
    joined = _join_requests(requests, _with_month_number(series, month_column), lane_by)
    return joined.filter("month_no between first_month and last_month")


def join_monthly_series(
    requests: DataFrame, zone_rows: DataFrame, *by: str
) -> DataFrame:
    """Join each filter key to the ``monthly_series`` of its matching zone mart rows."""
    return _join_requests_by_month(
        requests,
        monthly_series(_expand_filter_keys(zone_rows), *NAME_FILTER_COLUMNS, *by),
        "month_start",
        lane_by="month_start",
    )


def join_yearly_totals(
    requests: DataFrame, rollup: DataFrame, month_column: str, by: Sequence[str]
) -> DataFrame:
    """Return the ``offense_count`` per year and group for each filter key.

    Monthly totals are pivoted into one row per year, so a long range joins to a twelfth as many rows.
    """
    monthly_rows = _with_month_number(rollup, month_column).selectExpr(
        "*", "month_no % 12 as month", "month_no - month as january"
    )
    yearly_pivot = (
        _expand_filter_keys(monthly_rows)
        .groupBy(*NAME_FILTER_COLUMNS, *by, "january")
        .agg(
            F.expr("bit_or(shiftleft(1, month)) as present"),
            *(
                F.expr(f"sum(if(month = {month}, offense_count, 0)) as total_{month}")
                for month in range(12)
            ),
        )
    )
    range_mask = "shiftleft(2, least(last_month - january, 11)) - shiftleft(1, greatest(first_month - january, 0))"
    total_expr = " + ".join(
        f"getbit(months, {month}) * total_{month}" for month in range(12)
    )
    return (
        _join_requests(requests, yearly_pivot, lane_by=by[0])
        .filter("greatest(first_month, january) <= least(last_month, january + 11)")
        .withColumn("months", F.expr(f"present & ({range_mask})"))
        .filter("months != 0")
        .selectExpr(*FILTER_KEY, "lane", *by, f"{total_expr} as offense_count")
    )


def _join_zone_yearly_totals(
    requests: DataFrame, zone_mart: DataFrame, measures: Sequence[str]
) -> DataFrame:
    # A zone's census measures are constant within a year, so grouping by them adds no rows.
    return join_yearly_totals(
        requests,
        filter_zone_month(zone_mart),
        "month_start",
        ["zcta", "neighborhood", *measures],
    )


def totals_by(
    requests: DataFrame, rollup: DataFrame, month_column: str, by: str
) -> DataFrame:
    """Return the ``total`` per non-null value of the ``by`` column for each filter key."""
    yearly_totals = join_yearly_totals(
        requests, rollup.dropna(subset=by), month_column, [by]
    )
    return (
        yearly_totals.groupBy(*FILTER_KEY, "lane", by)
        .agg(offense_total().alias("total"))
        .drop("lane")
    )


def ranked_neighborhoods(
    requests: DataFrame, neighborhood_mart: DataFrame, k: int = TOP_NEIGHBORHOODS
) -> DataFrame:
    """Return the top ``k`` neighborhoods by total for each filter key."""
    rank_no = F.row_number().over(
        Window.partitionBy(FILTER_KEY).orderBy(F.desc("total"), "neighborhood")
    )
    totals = totals_by(requests, neighborhood_mart, "report_month", "neighborhood")
    return totals.withColumn("rank_no", rank_no).filter(F.col("rank_no") <= k)


def join_results_to_requests(
    results: DataFrame, requests: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join results to requests on the salted filter key. Each result is replicated only to the salts its key uses."""
    n_salts = requests.sparkSession.sparkContext.defaultParallelism
    salted_requests = requests.withColumn(
        "salt", F.pmod(F.hash("filter_id"), F.lit(n_salts))
    )
    replicated_results = results.join(
        salted_requests.select(*FILTER_KEY, "salt").distinct(), FILTER_KEY
    )
    return salted_requests.join(replicated_results, [*FILTER_KEY, "salt"], how).drop(
        *FILTER_KEY, "salt"
    )
