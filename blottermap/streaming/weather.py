"""Merge overlapping weather downloads into one daily table.

Each measure is stored with its download metadata, so the latest non-null value can be selected with ``max``. That
makes the result independent of the order in which files arrive.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blottermap.sources.weather import judge_weather_files, scan_weather_json
from blottermap.storage.warehouse import Change, Table, Warehouse
from blottermap.streaming.runner import start_stream

WEATHER_READINGS = Table("weather_readings")
REJECTED_WEATHER_FILES = Table("rejected_weather_files")

MEASURES = ("temp_max_c", "precip_mm")


def upsert_weather(
    files: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert downloads into ``weather_readings``, which is seeded from ``weather_daily``.

    Use ``read_latest_weather`` to read the values without their download metadata.
    """
    if not warehouse.stores(WEATHER_READINGS.name):
        # Null metadata sorts first, so any downloaded value takes precedence over a seeded one.
        null_metadata = (
            "timestamp(null) as fetched_at",
            "string(null) as file_name",
            "int(null) as day_no",
        )
        seed_df = warehouse.read("weather_daily").selectExpr("*", *null_metadata)
        warehouse.commit([WEATHER_READINGS.replace(_to_readings(seed_df))])

    def build_changes(batch: DataFrame) -> list[Change]:
        new_readings = _to_readings(
            scan_weather_json(batch).filter("obs_date is not null")
        )
        readings_by_date = (
            warehouse.read(WEATHER_READINGS.name)
            .union(new_readings)
            .groupBy("obs_date")
        )
        return [
            WEATHER_READINGS.replace(
                readings_by_date.agg(*(F.max(name).alias(name) for name in MEASURES))
            ),
            REJECTED_WEATHER_FILES.append(
                judge_weather_files(batch).filter("reason is not null")
            ),
        ]

    return start_stream(
        files, warehouse, WEATHER_READINGS.name, build_changes, every=every
    )


def read_latest_weather(warehouse: Warehouse) -> DataFrame:
    """Return one row per day with the latest non-null value of each measure."""
    value_columns = [F.col(name)["value"].alias(name) for name in MEASURES]
    return warehouse.read(WEATHER_READINGS.name).select("obs_date", *value_columns)


def _to_readings(daily_df: DataFrame) -> DataFrame:
    def attach_metadata(measure: Column) -> Column:
        return F.when(
            measure.isNotNull(),
            F.struct("fetched_at", "file_name", "day_no", measure.alias("value")),
        )

    return daily_df.select(
        "obs_date", *(attach_metadata(F.col(name)).alias(name) for name in MEASURES)
    )
