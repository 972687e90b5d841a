"""Per-zone totals, rates and labels for the map and the census charts. ``mart_df`` is the zone mart."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blottermap.functions.json_text import multipolygon_to_geojson
from blottermap.functions.measures import (
    offense_total,
    rate_per_thousand,
    round_half_away,
)
from blottermap.operators.filters import NO_FILTERS, Filters, filter_zone_month
from blottermap.operators.relational import rank_rows
from blottermap.storage.scratch import checkpoint

CENSUS_MEASURES = ("population", "poverty_rate_pct", "median_household_income")
MAP_CLASSES = 5


def zone_stats(
    df: DataFrame, *group_cols: str, counted: Column | None = None
) -> DataFrame:
    """Aggregate each zone's ``total``, primary ``neighborhood`` and the maximum of each census measure in ``df``.

    Each maximum is computed independently, so they may come from different vintages. ``counted`` filters the rows
    used for the metrics, but not those used to pick the neighborhood. A zone with no matching rows has a null total.
    """
    measure_cols = [name for name in CENSUS_MEASURES if name in df.columns]

    def mask_uncounted(name: str) -> Column:
        return F.col(name) if counted is None else F.when(counted, F.col(name))

    neighborhood_stats_df = df.groupBy(*group_cols, "zcta", "neighborhood").agg(
        offense_total().alias("weight"),
        F.sum(mask_uncounted("offense_count")).alias("total"),
        *(F.max(mask_uncounted(name)).alias(name) for name in measure_cols),
    )
    return neighborhood_stats_df.groupBy("zcta", *group_cols).agg(
        _main_neighborhood("weight").alias("neighborhood"),
        F.sum("total").alias("total"),
        *(F.max(name).alias(name) for name in measure_cols),
    )


def census_stats(mart_df: DataFrame, *group_cols: str) -> DataFrame:
    """Return the offense total, population, poverty rate and median income of each populated zone."""
    return (
        zone_stats(mart_df, *group_cols, counted=F.col("population") > 0)
        .filter("total is not null")
        .select(
            *group_cols,
            "zcta",
            F.col("total").alias("total_offenses"),
            "population",
            round_half_away(F.col("poverty_rate_pct"), 1).alias("poverty_rate_pct"),
            F.col("median_household_income").alias("median_income"),
            F.col("neighborhood").alias("primary_neighborhood"),
        )
    )


def demographics(mart_df: DataFrame, filters: Filters = NO_FILTERS) -> DataFrame:
    """Return ``census_stats`` for the given filters, sorted by total descending."""
    return census_stats(filter_zone_month(mart_df, filters)).orderBy(
        F.desc("total_offenses"), "zcta"
    )


def poverty_vs_rate(mart_df: DataFrame, filters: Filters = NO_FILTERS) -> DataFrame:
    """Return each populated zone's poverty rate and offenses per 1,000 residents over the whole period."""
    return (
        filter_zone_month(mart_df, filters)
        .filter("population > 0")
        .groupBy("zcta")
        .agg(
            round_half_away(F.max("poverty_rate_pct"), 1).alias("poverty_rate_pct"),
            F.max("population").alias("population"),
            round_half_away(
                rate_per_thousand(offense_total(), F.max("population")), 1
            ).alias("rate"),
        )
    )


def map_figures(mart_df: DataFrame, *group_cols: str) -> DataFrame:
    """Return the per-zone metrics shown on the map. Population and rate are 0 for unpopulated zones."""
    rate = round_half_away(rate_per_thousand(F.col("total"), F.col("population")), 1)
    return zone_stats(mart_df, *group_cols).select(
        *group_cols,
        "zcta",
        "neighborhood",
        "total",
        F.coalesce("population", F.lit(0)).alias("population"),
        F.coalesce(rate, F.lit(0.0)).alias("rate"),
    )


def join_zone_geometry(stats_df: DataFrame, geometry_df: DataFrame) -> DataFrame:
    """Inner join ``geom`` onto per-zone stats, dropping zones missing from either side."""
    return stats_df.join(geometry_df.select("zcta", "geom"), "zcta")


def geo_features(
    mart_df: DataFrame, geometry_df: DataFrame, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return ``map_figures`` with each zone's boundary as a GeoJSON string."""
    zones_df = join_zone_geometry(
        map_figures(filter_zone_month(mart_df, filters)), geometry_df
    )
    return zones_df.withColumn("geometry", multipolygon_to_geojson(F.col("geom"))).drop(
        "geom"
    )


def quantile_classes(
    mart_df: DataFrame, filters: Filters = NO_FILTERS, num_classes: int = MAP_CLASSES
) -> DataFrame:
    """Assign each zone a color class: 1 plus the number of interpolated quantile breaks strictly below its rate."""
    # A break is below a rate iff its position precedes the rate's first occurrence, so integer comparison suffices.
    below_flags = [
        (j * (F.col("peers") - 1) < num_classes * (F.col("rank") - 1)).cast("int")
        for j in range(1, num_classes)
    ]
    rates_df = map_figures(filter_zone_month(mart_df, filters)).select("zcta", "rate")
    return rank_rows(rates_df, "rate").select(
        "zcta", "rate", sum(below_flags, F.lit(1)).alias("rate_class")
    )


def zone_rates(mart_df: DataFrame) -> DataFrame:
    """Return the unrounded map rates for populated zones."""
    rate = rate_per_thousand(offense_total(), F.max("population"))
    return (
        filter_zone_month(mart_df)
        .groupBy("zcta")
        .agg(rate.alias("rate"))
        .filter("rate is not null")
    )


def zone_year_rates(mart_df: DataFrame) -> DataFrame:
    """Return yearly offenses per 1,000 residents, using the nearest census vintage. No minimum date is applied."""
    census_cols = ["acs_year", *CENSUS_MEASURES]
    grouped = mart_df.groupBy(
        "zcta", F.year("month_start").alias("event_year"), *census_cols
    )
    rate = rate_per_thousand(F.col("total"), F.col("population"))
    return grouped.agg(offense_total().alias("total")).select(
        "zcta", "event_year", "total", *census_cols, rate.alias("rate")
    )


def zone_neighborhood_shares(mart_df: DataFrame) -> DataFrame:
    """Return each zone-neighborhood pair's share of the zone's offenses and of the neighborhood's offenses."""
    pairs_df = checkpoint(
        filter_zone_month(mart_df)
        .filter("neighborhood is not null")
        .groupBy("zcta", "neighborhood")
        .agg(offense_total().alias("total"))
    )
    zones_df = pairs_df.groupBy("zcta").agg(
        F.sum("total").alias("zone_total"), _main_neighborhood("total").alias("main")
    )
    # A window is safe here: a neighborhood has at most one row per zone, whereas names per zone are unbounded.
    neighborhood_total = F.sum("total").over(Window.partitionBy("neighborhood"))
    return pairs_df.join(zones_df, "zcta").select(
        *pairs_df.columns,
        F.try_divide("total", "zone_total").alias("share_of_zone"),
        F.try_divide("total", neighborhood_total).alias("share_of_neighborhood"),
        (F.col("neighborhood") == F.col("main")).alias("is_primary"),
    )


def _main_neighborhood(weight_col: str) -> Column:
    """Build an aggregate that picks the non-null neighborhood with the largest weight, then the smallest name."""
    sort_key = F.when(
        F.col("neighborhood").isNotNull(), F.struct(-F.col(weight_col), "neighborhood")
    )
    return F.min(sort_key)["neighborhood"]
