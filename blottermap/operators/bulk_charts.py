"""Compute the item count and value sum of every dashboard chart for a table of filter sets in bulk.

Each chart is computed by its own operator, once per distinct filter key. Only its summary is joined to the requests.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blottermap.execution import run_in_parallel
from blottermap.functions.measures import offense_total
from blottermap.operators import filter_sets as bulk
from blottermap.operators import seasons
from blottermap.operators.filter_sets import FILTER_KEY
from blottermap.operators.filters import filter_zone_month
from blottermap.operators.relational import union_all
from blottermap.storage.scratch import write_scratch_table

# These charts have one row even if nothing matches.
SINGLE_ROW_CHARTS = ["correlation", "precip_correlation"]


def chart_summaries(
    neighborhood_mart: DataFrame,
    zone_mart: DataFrame,
    hourly: DataFrame,
    geometry: DataFrame,
    filter_sets: DataFrame,
) -> DataFrame:
    """Return ``item_count`` and the ``value_sum`` of the main measure for each valid filter set and chart."""
    requests = bulk.valid_requests(filter_sets)
    zone_rows = filter_zone_month(zone_mart)
    filter_keys = write_scratch_table(
        requests.select(FILTER_KEY).distinct(), "questions"
    )
    categorized = neighborhood_mart.filter("offense_category is not null")
    flagged_zones = zone_rows.withColumn("is_inhabited", F.expr("population > 0"))
    zone_years = bulk.join_yearly_totals(
        filter_keys, flagged_zones, "month_start", ["zcta", "is_inhabited"]
    )
    shared_aggregates = [
        bulk.join_yearly_totals(
            filter_keys, categorized, "report_month", ["offense_category"]
        ),
        bulk.join_monthly_series(filter_keys, zone_rows),
        bulk.join_monthly_series(
            filter_keys,
            zone_rows.filter("offense_category is not null"),
            "offense_category",
        ),
        _aggregate_totals(zone_years, "lane", "zcta", "is_inhabited"),
    ]
    category_years, monthly_series, category_series, zone_totals = run_in_parallel(
        filter_sets.sparkSession,
        lambda df: write_scratch_table(df, "charts"),
        shared_aggregates,
    )
    category_months = category_series.withColumnRenamed("total", "offense_count")
    zones_with_geometry = zone_totals.join(geometry.select("zcta"), "zcta")
    charts = {
        "trend": (
            bulk.totals_by(
                filter_keys, neighborhood_mart, "report_month", "report_month_year"
            ),
            "total",
        ),
        "by_category": (
            _aggregate_totals(category_years, "offense_category"),
            "offense_count",
        ),
        "category_by_year": (category_years, "offense_count"),
        "top_neighborhoods": (
            bulk.ranked_neighborhoods(filter_keys, neighborhood_mart),
            "total",
        ),
        "by_hour": (
            bulk.totals_by(filter_keys, hourly, "month_start", "occur_hour"),
            "total",
        ),
        "heatmap": (seasons.heatmap_cells(category_months, *FILTER_KEY), "avg_total"),
        "weather_monthly": (monthly_series, "total"),
        "seasonality": (
            seasons.seasonality(monthly_series, *FILTER_KEY),
            "avg_offenses",
        ),
        "correlation_points": (monthly_series.filter("high_c is not null"), "total"),
        "correlation": (seasons.correlation(monthly_series, *FILTER_KEY), "r_temp"),
        "precip_points": (
            monthly_series.dropna(subset=seasons.DASHBOARD_PRECIP),
            "total",
        ),
        "precip_buckets": (
            seasons.precip_buckets(monthly_series, *FILTER_KEY),
            "avg_offenses",
        ),
        "precip_correlation": (
            seasons.precip_correlation(monthly_series, *FILTER_KEY),
            "r_precip",
        ),
        "precip_by_category": (
            seasons.category_correlations(category_series, *FILTER_KEY),
            "avg_offenses",
        ),
        "demographics": (zone_totals.filter("is_inhabited"), "offense_count"),
        "geo_features": (
            _aggregate_totals(zones_with_geometry, "zcta"),
            "offense_count",
        ),
    }
    # Measures have at most three decimal places, so casting to decimal makes the sums exact and order-independent.
    chart_items = union_all(
        df.selectExpr(
            *FILTER_KEY,
            f"'{chart}' as chart",
            "1 as items",
            f"cast({measure} as decimal(28, 3)) as value",
        )
        for chart, (df, measure) in charts.items()
    )
    default_rows = filter_keys.select(
        "*", F.explode(F.lit(list(charts))).alias("chart"), F.lit(0).alias("items")
    )
    item_count = F.when(F.col("chart").isin(SINGLE_ROW_CHARTS), 1).otherwise(
        F.sum("items")
    )
    grouped_items = union_all([chart_items, default_rows]).groupBy(*FILTER_KEY, "chart")
    return bulk.join_results_to_requests(
        grouped_items.agg(
            item_count.alias("item_count"),
            F.sum("value").cast("double").alias("value_sum"),
        ),
        requests,
    )


def _aggregate_totals(df: DataFrame, *group_cols: str) -> DataFrame:
    return df.groupBy(*FILTER_KEY, *group_cols).agg(
        offense_total().alias("offense_count")
    )
