"""Define the region as the zones that overlap the selected states, using the national zone-to-county file."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blottermap.functions.parsing import matches, strip_whitespace

# FIPS codes of the states loaded by default.
REGION_STATES = ("41", "53")

# Layout of the pipe-delimited zone-to-county file. Field indexes are zero-based.
HEADER_PREFIX = "OID_ZCTA5_20"
ZONE_FIELD_INDEX = 1
COUNTY_FIELD_INDEX = 9
HTML_START_PATTERN = r"\A(?:<!|<html)"


def scan_region_zones(
    lines: DataFrame, states: Sequence[str] = REGION_STATES
) -> DataFrame:
    """Return the distinct five-digit ZCTAs that overlap a county in any of ``states``."""
    fields = F.split("line_text", r"\|")
    zone, county = (
        strip_whitespace(F.get(fields, index))
        for index in (ZONE_FIELD_INDEX, COUNTY_FIELD_INDEX)
    )
    return (
        lines.filter(
            ~F.col("line_text").startswith(HEADER_PREFIX)
            & F.left(county, F.lit(2)).isin(list(states))
        )
        .select(zone.alias("zcta"))
        .filter(matches(F.col("zcta"), "[0-9]{5}"))
        .distinct()
    )


def filter_to_region(national_df: DataFrame, region_zones: DataFrame) -> DataFrame:
    """Filter a national table to rows whose ``zcta`` is in ``region_zones``, the output of ``scan_region_zones``."""
    # There are only 100,000 five-digit codes, so the region is always small enough to broadcast.
    return national_df.join(F.broadcast(region_zones), "zcta", "left_semi").select(
        *national_df.columns
    )


def judge_zone_county_file(lines: DataFrame) -> DataFrame:
    """Return one row with the file's rejection ``reason``, which is null if the file is valid."""
    nonblank_lines = lines.select(
        "line_no", strip_whitespace(F.col("line_text")).alias("text")
    ).filter("text != ''")
    is_html = F.min_by(F.col("text").rlike(HTML_START_PATTERN), "line_no")
    return nonblank_lines.select(
        F.when(is_html, "an HTML page instead of data").alias("reason")
    )
