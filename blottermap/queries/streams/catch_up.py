"""Each query runs a stream until all available input is processed, then returns its sink table.

When called again with the same ``root``, a query resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from blottermap.queries.workspace import open_warehouse
from blottermap.streaming import episodes, records, totals, weather


def stream_offense_files(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Append the staged records of each valid offense file to the offense log and return the log."""
    warehouse = open_warehouse(spark, data_dir, root)
    records.log_offense_files(
        warehouse.base.stream("offense_files"), warehouse
    ).awaitTermination()
    return warehouse.read(records.OFFENSE_LOG.name)


def stream_distinct_offenses(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the deduplicated raw offense records."""
    warehouse = open_warehouse(spark, data_dir, root)
    records.pass_distinct_offenses(
        warehouse.base.stream("offenses"), warehouse
    ).awaitTermination()
    return warehouse.read(records.DISTINCT_OFFENSES.name)


def stream_neighborhood_mart(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Update the neighborhood mart with streaming upserts and return it."""
    warehouse = open_warehouse(spark, data_dir, root)
    totals.keep_neighborhood_mart(
        warehouse.base.stream("offenses"), warehouse
    ).awaitTermination()
    return warehouse.read(totals.LIVE_NEIGHBORHOOD_MART.name)


def stream_zone_daily(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return daily totals per zone, joined to the daily weather."""
    warehouse = open_warehouse(spark, data_dir, root)
    totals.keep_zone_daily(
        warehouse.base.stream("offenses"), warehouse
    ).awaitTermination()
    return warehouse.read(totals.ZONE_DAILY.name)


def stream_rolling_totals(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return totals per neighborhood over a four-week window that slides by one week."""
    warehouse = open_warehouse(spark, data_dir, root)
    totals.keep_rolling_totals(
        warehouse.base.stream("offenses"), warehouse
    ).awaitTermination()
    return warehouse.read(totals.ROLLING_TOTALS.name)


def stream_address_episodes(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Sessionize repeated offenses at each address and return the resulting episodes."""
    warehouse = open_warehouse(spark, data_dir, root)
    episodes.track_address_episodes(
        warehouse.base.stream("offenses"), warehouse
    ).awaitTermination()
    return episodes.read_current_episodes(warehouse)


def stream_weather_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert downloads into the stored weather and return one row per day with the latest value of each measure."""
    warehouse = open_warehouse(spark, data_dir, root)
    weather.upsert_weather(
        warehouse.base.stream("weather_files"), warehouse
    ).awaitTermination()
    return weather.read_latest_weather(warehouse)
