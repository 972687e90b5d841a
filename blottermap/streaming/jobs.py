"""Registry of streaming jobs and their input tables."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from blottermap.storage.warehouse import Warehouse
from blottermap.streaming import episodes, records, totals, weather


class StreamingJob(NamedTuple):
    """A job's input table name and its start function, which takes the stream, a warehouse and a trigger interval."""

    reads: str
    start: Callable[[DataFrame, Warehouse, str | None], StreamingQuery]


STREAMS = {
    "offense-log": StreamingJob("offense_files", records.log_offense_files),
    "distinct-offenses": StreamingJob("offenses", records.pass_distinct_offenses),
    "neighborhood-mart": StreamingJob("offenses", totals.keep_neighborhood_mart),
    "zone-daily": StreamingJob("offenses", totals.keep_zone_daily),
    "rolling-totals": StreamingJob("offenses", totals.keep_rolling_totals),
    "address-episodes": StreamingJob("offenses", episodes.track_address_episodes),
    "weather": StreamingJob("weather_files", weather.upsert_weather),
}
