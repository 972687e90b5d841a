"""Validation checks that dimension downloads must pass before any data is written."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blottermap.operators.relational import union_all
from blottermap.sources.boundaries import judge_boundary_release, scan_zone_features
from blottermap.sources.census import judge_acs_files, scan_acs_json
from blottermap.sources.gazetteer import judge_archives, scan_gazetteer
from blottermap.sources.region import judge_zone_county_file
from blottermap.sources.tables import TableSource
from blottermap.sources.weather import judge_weather_files, scan_weather_json


class DownloadValidationError(RuntimeError):
    """Raised when a required download is missing or invalid. None of its data is loaded."""


@dataclass(frozen=True)
class DimensionSpec:
    """A dimension table's source download, primary key and additional non-nullable columns."""

    download: str
    key: tuple[str, ...]
    required: tuple[str, ...] = ()


DIMENSIONS = {
    "zcta_geometry": DimensionSpec("boundary_features", ("zcta",), ("geom",)),
    "zcta_reference": DimensionSpec(
        "gazetteer_files", ("zcta",), ("intpt_lat", "intpt_lon")
    ),
    "acs_zcta": DimensionSpec("acs_files", ("zcta", "acs_year")),
    "weather_daily": DimensionSpec("weather_files", ("obs_date",)),
}

PAYLOAD_VALIDATORS = {
    "zone_county_lines": judge_zone_county_file,
    "boundary_features": judge_boundary_release,
    "gazetteer_files": judge_archives,
    "acs_files": judge_acs_files,
    "weather_files": judge_weather_files,
}

NATIONAL_SCANS = {
    "boundary_features": scan_zone_features,
    "gazetteer_files": scan_gazetteer,
    "acs_files": scan_acs_json,
}


def read_required_download(downloads: TableSource, name: str) -> DataFrame:
    """Read a download, raising ``DownloadValidationError`` if it is missing."""
    if not downloads.has(name):
        raise DownloadValidationError(f"{name}: no download")
    return downloads.read(name)


def parse_downloads(
    downloads: dict[str, DataFrame], region: DataFrame | None
) -> dict[str, DataFrame]:
    """Parse the downloads into one DataFrame per dimension table. ``region`` is required for all but weather."""

    def parse_download(name: str) -> DataFrame:
        files = downloads[name]
        return (
            NATIONAL_SCANS[name](files, region)
            if name in NATIONAL_SCANS
            else scan_weather_json(files)
        )

    return {
        table: parse_download(spec.download)
        for table, spec in DIMENSIONS.items()
        if spec.download in downloads
    }


def check_payloads(downloads: dict[str, DataFrame]) -> DataFrame:
    """Return each file's validation result. Downloads stored as a single table of lines have a null ``file_name``."""
    return union_all(
        _with_file_name(PAYLOAD_VALIDATORS[name](download)).select(
            F.lit(name).alias("source_table"),
            "file_name",
            F.col("reason").isNull().alias("ok"),
            "reason",
        )
        for name, download in downloads.items()
    )


def check_keys(batches: dict[str, DataFrame]) -> DataFrame:
    """Count total rows, rows with nulls in required columns, and duplicate keys per table and file."""
    key_counts = (
        union_all(_extract_keys(table, batch) for table, batch in batches.items())
        .groupBy("table_name", "file_name", "key")
        .agg(F.count("*").alias("rows"), F.count_if("incomplete").alias("null_rows"))
    )
    return (
        key_counts.groupBy("table_name", "file_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("null_rows").alias("null_rows"),
            F.count_if(F.col("key").isNotNull() & (F.col("rows") > 1)).alias(
                "repeated_keys"
            ),
        )
        .withColumn("ok", F.expr("null_rows = 0 and repeated_keys = 0"))
    )


def _extract_keys(table: str, batch: DataFrame) -> DataFrame:
    key_cols = DIMENSIONS[table].key
    required_cols = DIMENSIONS[table].required

    def build_any_null_predicate(col_names: tuple[str, ...]) -> str:
        return " or ".join(f"{name} is null" for name in col_names)

    return _with_file_name(batch).select(
        F.lit(table).alias("table_name"),
        "file_name",
        F.when(
            ~F.expr(build_any_null_predicate(key_cols)), F.to_json(F.struct(*key_cols))
        ).alias("key"),
        F.expr(build_any_null_predicate(key_cols + required_cols)).alias("incomplete"),
    )


def _with_file_name(df: DataFrame) -> DataFrame:
    return (
        df
        if "file_name" in df.columns
        else df.withColumn("file_name", F.lit(None).cast("string"))
    )
