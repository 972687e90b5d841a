"""Streaming aggregations over offense rows.

Offenses can be reported years late, so there is no watermark and late data is never dropped. The state holds one or
two values per group, and the number of groups is bounded by dates and areas rather than by the number of offenses.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blottermap.functions.measures import offense_total
from blottermap.operators import marts
from blottermap.operators.enrichment import join_daily_weather
from blottermap.operators.relational import drop_null_rows, null_safe_anti_join
from blottermap.operators.staging import stage_offenses
from blottermap.operators.zoning import assign_zones
from blottermap.plans.models import Models
from blottermap.storage.warehouse import Table, Warehouse
from blottermap.streaming.runner import merge_into, start_stream

LIVE_NEIGHBORHOOD_MART = Table(
    "live_mart_neighborhood", "report_year", lambda: F.year("report_month")
)
ZONE_DAILY = Table("zone_daily", "event_year", lambda: F.year("event_date"))
ROLLING_TOTALS = Table("rolling_totals", "start_year", lambda: F.year("window_start"))

WINDOW_WEEKS = 4


def keep_neighborhood_mart(
    offenses: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Incrementally maintain ``live_mart_neighborhood``, the neighborhood mart over all rows received so far."""
    mart = marts.neighborhood_mart(stage_offenses(offenses))
    return _start_upsert_stream(
        mart,
        warehouse,
        LIVE_NEIGHBORHOOD_MART,
        ["report_month_year", *marts.MART_DIMENSIONS],
        every,
    )


def keep_zone_daily(
    offenses: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain ``zone_daily``: row counts and totals per zone and event date, joined with daily weather.

    Boundaries and weather come from a snapshot of the warehouse taken when the stream starts.
    """
    models = Models(warehouse)
    totals = marts.daily_totals(
        assign_zones(stage_offenses(offenses), models.zone_grid.materialized()), "zcta"
    )
    return _start_upsert_stream(
        join_daily_weather(totals, models.weather),
        warehouse,
        ZONE_DAILY,
        ["zcta", "event_date"],
        every,
    )


def keep_rolling_totals(
    offenses: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain ``rolling_totals``: row counts and totals per neighborhood over sliding windows of report dates.

    Each window is four weeks long, and a new one starts every Monday.
    """
    totals = rolling_totals(stage_offenses(offenses))
    return _start_upsert_stream(
        totals, warehouse, ROLLING_TOTALS, ["neighborhood", "window_start"], every
    )


def rolling_totals(staged_df: DataFrame, window_weeks: int = WINDOW_WEEKS) -> DataFrame:
    """Aggregate offenses per neighborhood over sliding windows.

    Uses date arithmetic because ``window`` casts to timestamps, which would make the result depend on the time zone.
    """
    return (
        drop_null_rows(staged_df, "neighborhood", "report_date")
        .withColumn("monday", F.next_day(F.date_sub("report_date", 7), "Mon"))
        .withColumn(
            "days_back", F.explode(F.lit([7 * week for week in range(window_weeks)]))
        )
        .withColumn("window_start", F.date_sub("monday", "days_back"))
        .groupBy(
            "neighborhood",
            "window_start",
            F.date_add("window_start", 7 * window_weeks).alias("window_end"),
        )
        .agg(F.count("*").alias("row_count"), offense_total().alias("total"))
    )


def _start_upsert_stream(
    totals: DataFrame,
    warehouse: Warehouse,
    table: Table,
    key_columns: Sequence[str],
    every: str | None,
) -> StreamingQuery:
    """Start a stream that upserts the groups updated by each micro-batch."""

    def upsert(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return null_safe_anti_join(existing_df, updates_df, key_columns).unionByName(
            updates_df
        )

    warehouse.create_if_missing(table.name, totals.schema)
    return start_stream(
        totals,
        warehouse,
        table.name,
        lambda batch: [merge_into(warehouse, table, batch, upsert)],
        "update",
        every,
    )
