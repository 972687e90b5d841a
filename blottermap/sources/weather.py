"""Validate and parse weather responses, which are JSON objects with parallel arrays under ``daily``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blottermap.functions.json_text import is_json, json_number, parse_json
from blottermap.functions.parsing import parse_iso_date

# Read the arrays as variants so that a type mismatch nulls only that element, not the whole array.
RESPONSE_SCHEMA = "daily struct<time: variant, temperature_2m_max: variant, precipitation_sum: variant>"


def judge_weather_files(files: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` column, which is null for valid files."""
    return files.withColumn(
        "reason", F.when(~is_json(F.col("body"), "{"), "not a JSON object")
    )


def scan_weather_json(files: DataFrame) -> DataFrame:
    """Return one row per day listed in each valid file. Short or missing measurement arrays are padded with nulls."""
    body = F.col("body")
    daily = F.when(
        is_json(body, "{"), F.array(parse_json(body, RESPONSE_SCHEMA)["daily"])
    )
    array_cols = [
        F.expr(f"coalesce(try_cast({field} as array<variant>), array()) as {field}")
        for field in ("time", "temperature_2m_max", "precipitation_sum")
    ]
    days = F.slice(
        F.arrays_zip("time", "temperature_2m_max", "precipitation_sum"),
        1,
        F.size("time"),
    )
    return (
        files.select("file_name", "fetched_at", F.inline(daily))
        .select("file_name", "fetched_at", *array_cols)
        .select("file_name", "fetched_at", F.posexplode(days).alias("day_no", "day"))
        .select(
            "file_name",
            "day_no",
            "fetched_at",
            parse_iso_date(F.col("day.time").try_cast("string")).alias("obs_date"),
            json_number(F.col("day.temperature_2m_max")).alias("temp_max_c"),
            json_number(F.col("day.precipitation_sum")).alias("precip_mm"),
        )
    )
