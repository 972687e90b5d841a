"""Staging transformations that clean the raw tables and parse them into typed columns."""

from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blottermap.functions.parsing import (
    clean_text,
    parse_coordinate,
    parse_count,
    parse_us_date,
)
from blottermap.functions.sphere import is_valid_lat_lon
from blottermap.operators.relational import with_pushdown_barrier

OFFENSE_PARSERS = {
    "case_number": clean_text,
    "neighborhood": clean_text,
    "offense_category": clean_text,
    "offense_type": clean_text,
    "council_district": clean_text,
    "offense_count": parse_count,
    "open_data_lat": parse_coordinate,
    "open_data_lon": parse_coordinate,
    "occur_date": parse_us_date,
    "report_date": parse_us_date,
    "occur_time": clean_text,
    "report_month_year": clean_text,
}


def stage_offenses(offenses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse raw offenses into typed columns, preserving the row count. ``keep`` lists columns to pass through.

    Offenses are counted on ``event_date``, which is the occurrence date, falling back to the report date.
    """
    staged_df = offenses.select(
        *keep, *_parsed_columns(offenses.sparkSession), "_loaded_at"
    )
    return staged_df.withColumn("event_date", F.coalesce("occur_date", "report_date"))


def filter_valid_coordinates(staged_df: DataFrame) -> DataFrame:
    """Return staged offenses with a valid latitude and longitude."""
    return with_pushdown_barrier(staged_df, "open_data_lat", "open_data_lon").filter(
        is_valid_lat_lon()
    )


def stage_acs(acs: DataFrame) -> DataFrame:
    """Stage census estimates per zone and vintage, adding the poverty rate where it is defined."""
    poverty_universe = F.col("poverty_universe")
    return acs.select(
        clean_text(F.col("zcta")).alias("zcta"),
        clean_text(F.col("acs_year")).alias("acs_year"),
        "population",
        "poverty_universe",
        "poverty_count",
        "median_household_income",
        F.when(
            poverty_universe > 0, 100.0 * F.col("poverty_count") / poverty_universe
        ).alias("poverty_rate_pct"),
        "_loaded_at",
    ).filter("zcta is not null")


def stage_weather(weather: DataFrame) -> DataFrame:
    """Select the daily weather columns, which are already typed at load time."""
    return weather.select("obs_date", "temp_max_c", "precip_mm", "_loaded_at")


def stage_zone_geometry(geometry: DataFrame) -> DataFrame:
    """Stage zone boundaries, dropping rows missing a zone code or geometry."""
    return geometry.select(
        clean_text(F.col("zcta")).alias("zcta"), "geom", "_loaded_at"
    ).filter("zcta is not null and geom is not null")


def stage_zone_points(points: DataFrame) -> DataFrame:
    """Stage label points, dropping rows missing a zone code or either coordinate."""
    return points.select(
        clean_text(F.col("zcta")).alias("zcta"), "intpt_lat", "intpt_lon", "_loaded_at"
    ).filter("zcta is not null and intpt_lat is not null and intpt_lon is not null")


@lru_cache(maxsize=1)
def _parsed_columns(_session: SparkSession) -> tuple[Column, ...]:
    """Build the parsing expressions. Cached per session because building them takes hundreds of JVM calls."""
    return tuple(
        parser(F.col(name)).alias(name) for name, parser in OFFENSE_PARSERS.items()
    )
