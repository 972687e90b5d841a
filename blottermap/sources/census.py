"""Parse national census (ACS) responses. Each yearly vintage is a JSON array of arrays, starting with a header row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blottermap.functions.dates import HISTORY_START
from blottermap.functions.json_text import is_json, parse_json
from blottermap.functions.parsing import parse_acs_int
from blottermap.sources.region import filter_to_region

# Response layout: the zone column is looked up by header name, and the measures are at indexes 1 to 4.
ZONE_HEADER = "zip code tabulation area"
MEASURE_TYPES = {
    "population": "bigint",
    "poverty_universe": "bigint",
    "poverty_count": "bigint",
    "median_household_income": "int",
}


def judge_acs_files(files: DataFrame) -> DataFrame:
    """Validate each file and return its name, year and rejection ``reason`` (null if valid)."""
    reason = F.when(
        ~_is_accepted(), "not a JSON array of a header and at least one row"
    )
    return files.select("file_name", "acs_year", reason.alias("reason"))


def scan_acs_text(files: DataFrame) -> DataFrame:
    """Return the nationwide rows of all valid files, with measures as raw strings."""
    tables = files.select(
        "file_name",
        "acs_year",
        F.explode(F.when(_is_accepted(), F.array(_parse_body()))).alias("table"),
    )
    measure_cols = [
        F.get("cells", index).alias(name)
        for index, name in enumerate(MEASURE_TYPES, start=1)
    ]
    return (
        tables.withColumn(
            "zone_position",
            (F.array_position(F.get("table", 0), ZONE_HEADER) - 1).cast("int"),
        )
        .select(
            "file_name",
            "acs_year",
            "zone_position",
            F.posexplode("table").alias("row_no", "cells"),
        )
        .filter("row_no > 0 and zone_position >= 0")
        .select(
            "file_name",
            F.get("cells", "zone_position").alias("zcta"),
            "acs_year",
            *measure_cols
        )
    )


def scan_acs_json(files: DataFrame, region: DataFrame) -> DataFrame:
    """Return the region's population, poverty and income measures from all valid files."""
    parsed_measures = {
        name: parse_acs_int(F.col(name), data_type)
        for name, data_type in MEASURE_TYPES.items()
    }
    return filter_to_region(scan_acs_text(files), region).withColumns(parsed_measures)


def expected_vintages(
    files: DataFrame, first_year: int = HISTORY_START.year
) -> DataFrame:
    """Return every year from ``first_year`` through the latest year with a valid file, including years with no file."""
    latest_year = F.greatest(
        F.max(F.when(_is_accepted(), F.col("acs_year").try_cast("int"))),
        F.lit(first_year),
    )
    return (
        files.select(latest_year.alias("latest"))
        .select(F.explode(F.sequence(F.lit(first_year), "latest")).alias("year"))
        .select(F.col("year").cast("string").alias("acs_year"))
    )


def missing_vintages(files: DataFrame, stored_acs: DataFrame) -> DataFrame:
    """Return the expected years that have no rows in ``stored_acs``."""
    return expected_vintages(files).join(
        stored_acs.select("acs_year"), "acs_year", "left_anti"
    )


def _parse_body() -> Column:
    return parse_json(F.col("body"), "array<array<string>>")


def _is_accepted() -> Column:
    has_rows = (F.array_size(_parse_body()) >= 2) & F.forall(
        _parse_body(), lambda row: row.isNotNull()
    )
    return is_json(F.col("body"), "[") & F.coalesce(has_rows, F.lit(False))
