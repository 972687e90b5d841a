"""The three rollups that dashboards read.

They use different date columns and filters, so their totals are not expected to match:

* the neighborhood mart groups by the report month label and requires nothing else,
* the zone mart uses the event date and requires a location inside a zone,
* the hourly rollup uses only the occurrence date and requires a parseable time.

``by`` limits a rollup to the dimensions that the caller needs, which prunes the scan and reduces the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blottermap.functions.measures import offense_total
from blottermap.functions.parsing import parse_hour, parse_month_label
from blottermap.operators.enrichment import (
    CENSUS_COLUMNS,
    MONTHLY_WEATHER_COLUMNS,
    join_monthly_weather,
    join_nearest_vintage,
)
from blottermap.operators.relational import drop_null_rows

MART_DIMENSIONS = ("neighborhood", "offense_category", "offense_type")
HOURLY_DIMENSIONS = ("offense_category", "neighborhood", "report_month_year")
ZONE_MART_KEY = ("month_start", "zcta", *MART_DIMENSIONS)


def neighborhood_mart(
    staged: DataFrame, by: Sequence[str] = MART_DIMENSIONS
) -> DataFrame:
    """Aggregate offenses by report month label. Unparseable labels are kept, with a null ``report_month``."""
    report_month = parse_month_label(F.col("report_month_year"))
    return (
        staged.filter("report_month_year is not null")
        .groupBy("report_month_year", *by)
        .agg(report_month.alias("report_month"), offense_total().alias("offense_count"))
    )


def hourly_rollup(
    staged: DataFrame, by: Sequence[str] = HOURLY_DIMENSIONS
) -> DataFrame:
    """Aggregate offenses by hour of day and month of occurrence."""
    return (
        drop_null_rows(
            staged.withColumn("occur_hour", parse_hour(F.col("occur_time"))),
            "occur_hour",
            "occur_date",
        )
        .groupBy("occur_hour", *by, F.trunc("occur_date", "month").alias("month_start"))
        .agg(offense_total().alias("offense_count"))
    )


def zone_totals(
    zoned: DataFrame, by: Sequence[str] = MART_DIMENSIONS, weight: Column | int = 1
) -> DataFrame:
    """Aggregate offenses by event month and zone. ``offense_rows`` distinguishes a zero total from an empty group.

    Offenses with a ``weight`` of -1 are subtracted, which produces the delta for deleting them.
    """
    return (
        zoned.filter("zcta is not null and event_date is not null")
        .groupBy(F.trunc("event_date", "month").alias("month_start"), "zcta", *by)
        .agg(
            F.sum(F.coalesce("offense_count", F.lit(0)) * weight).alias(
                "offense_count"
            ),
            F.sum(F.lit(weight)).alias("offense_rows"),
        )
    )


def apply_zone_totals_delta(totals: DataFrame, delta: DataFrame) -> DataFrame:
    """Apply a delta to ``zone_totals``, dropping groups that have no offense rows left."""
    return (
        totals.select(delta.columns)
        .union(delta)
        .groupBy(*ZONE_MART_KEY)
        .agg(
            F.sum("offense_count").alias("offense_count"),
            F.sum("offense_rows").alias("offense_rows"),
        )
        .filter("offense_rows > 0")
    )


def zone_mart(
    totals: DataFrame, acs: DataFrame, monthly_weather: DataFrame
) -> DataFrame:
    """Enrich ``zone_totals`` with census and weather data. Both depend only on the key, so they are joined last."""
    return join_monthly_weather(
        join_nearest_vintage(totals, acs), monthly_weather
    ).select(
        *ZONE_MART_KEY,
        *CENSUS_COLUMNS,
        *MONTHLY_WEATHER_COLUMNS,
        "offense_count",
        "offense_rows"
    )


def daily_totals(offenses: DataFrame, *by: str) -> DataFrame:
    """Return row counts and totals by event date and the ``by`` columns, skipping rows where any of these is null."""
    return (
        drop_null_rows(offenses, *by, "event_date")
        .groupBy(*by, "event_date")
        .agg(F.count("*").alias("row_count"), offense_total().alias("total"))
    )
