"""Read raw files from the landing zone into the download table schemas.

File names encode metadata missing from the content: a four-digit year and a UTC timestamp (``YYYYMMDD`` or
``YYYYMMDDTHHMMSS``), which defaults to the modification time. Extensions are case-insensitive, and empty files
are treated as regular downloads. Names starting with a dot or an underscore are silently ignored; any other
skipped entries are logged in a warning.

    offense_files/offenses_2025_20260406T090000_017.csv
    zone_county_lines/zones.txt
    boundary_features/zones.geojson
    gazetteer_files/gazetteer_20260601.zip
    acs_files/acs_2024.json
    weather_files/weather_20260601.json
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blottermap.functions.json_text import is_json, parse_json
from blottermap.sources.tables import STREAM_OPTIONS
from blottermap.storage.files import FileStatus, HadoopDirectory
from blottermap.storage.scratch import write_scratch_table

FILE_YEAR_PATTERN = r"(?<![0-9])[0-9]{4}(?![0-9])"
FILE_TIMESTAMP_PATTERN = r"(?<![0-9])[0-9]{8}(?:T[0-9]{6})?(?![0-9])"
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
COLLECTION_EXTENSIONS = ("json", "geojson")
FEATURE_LINE_EXTENSIONS = ("jsonl", "geojsonl", "ndjson")

log = logging.getLogger(__name__)


def read_offense_files(
    spark: SparkSession, path: str, streaming: bool = False
) -> DataFrame:
    """List the yearly CSV files. After filtering, ``offense_csv`` reads them by input split, so they can be any size.

    Files with the same timestamp in their name form one run. All files without a timestamp also form one run.
    """
    files = _read_files(spark, path, ["csv"], streaming)
    fallback_run_at = F.col("modified_at")
    if not streaming:
        fallback_run_at = (
            files.filter("stamp is null").select(F.max("modified_at")).scalar()
        )
    run_at = F.coalesce("stamp", fallback_run_at).alias("run_at")
    listing = files.select(
        "file_name", run_at, _extract_file_year().alias("file_year"), "path", "bytes"
    )
    return listing if streaming else write_scratch_table(listing, "listing")


def read_gazetteer_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the zip archives of zone label points."""
    return _read_files(spark, path, ["zip"]).select("file_name", _fetched_at(), "body")


def read_acs_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the census responses, one per vintage."""
    return _read_files(spark, path, ["json"]).select(
        "file_name", _extract_file_year().alias("acs_year"), _decode_body()
    )


def read_weather_files(
    spark: SparkSession, path: str, streaming: bool = False
) -> DataFrame:
    """Read the weather responses."""
    return _read_files(spark, path, ["json"], streaming).select(
        "file_name", _fetched_at(), _decode_body()
    )


def read_zone_county_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of the zone-to-county file. ``line_no`` is monotonically increasing but not consecutive."""
    return spark.read.text(path).selectExpr(
        "monotonically_increasing_id() as line_no", "value as line_text"
    )


def read_boundary_features(spark: SparkSession, path: str) -> DataFrame:
    """Read features from FeatureCollection documents and from newline-delimited GeoJSON, which is splittable."""
    documents = _read_files(
        spark, path, COLLECTION_EXTENSIONS, read_elsewhere=FEATURE_LINE_EXTENSIONS
    )
    collections = documents.select(_decode_body()).filter(is_json(F.col("body"), "{"))
    features = collections.select(
        F.explode(parse_json(F.col("body"), "features array<string>")["features"])
    )
    lines = spark.read.text(
        path, pathGlobFilter=_build_extension_glob(FEATURE_LINE_EXTENSIONS)
    ).filter("trim(value) != ''")
    return lines.union(features).selectExpr(
        "monotonically_increasing_id() as feature_no", "value as feature_json"
    )


READERS = {
    "offense_files": read_offense_files,
    "zone_county_lines": read_zone_county_lines,
    "boundary_features": read_boundary_features,
    "gazetteer_files": read_gazetteer_files,
    "acs_files": read_acs_files,
    "weather_files": read_weather_files,
}
STREAMED_DOWNLOADS = ("offense_files", "weather_files")


@dataclass(frozen=True)
class LandingZone:
    """A directory with one subdirectory of landed files per download type."""

    spark: SparkSession
    path: str

    def has(self, name: str) -> bool:
        return name in READERS and any(
            file[0] not in "._"
            for file in HadoopDirectory(self.spark, self.path).names(name)
        )

    def read(self, name: str) -> DataFrame:
        return READERS[name](self.spark, f"{self.path}/{name}")

    def stream(self, name: str) -> DataFrame:
        """Return a streaming DataFrame of offense or weather files."""
        if name not in STREAMED_DOWNLOADS:
            raise ValueError(f"{name} cannot be streamed from landed files")
        return READERS[name](self.spark, f"{self.path}/{name}", streaming=True)


def _read_files(
    spark: SparkSession,
    path: str,
    extensions: Sequence[str],
    streaming: bool = False,
    read_elsewhere: Sequence[str] = (),
) -> DataFrame:
    """Read the files with the given extensions. A file is opened only if its ``body`` column is selected."""
    entries = [
        entry
        for entry in HadoopDirectory(spark, path).entries()
        if entry.name[0] not in "._"
    ]
    skipped_names = [
        entry.name
        for entry in entries
        if not _has_extension(entry, [*extensions, *read_elsewhere])
    ]
    if skipped_names:
        log.warning(
            "Not read in %s, where files should end in .%s: %s",
            path,
            extensions[0],
            ", ".join(skipped_names),
        )

    reader = spark.readStream.options(**STREAM_OPTIONS) if streaming else spark.read
    files = reader.load(
        path,
        "binaryFile",
        BINARY_FILE_SCHEMA,
        pathGlobFilter=_build_extension_glob(extensions),
    )
    empty_files = [
        entry
        for entry in entries
        if _has_extension(entry, extensions) and not entry.bytes
    ]
    if empty_files and not streaming:
        # Spark's readers skip empty files, so add them explicitly. A file populated after the listing stays empty here.
        metadata = {
            "path": [f"{path}/{f.name}" for f in empty_files],
            "millis": [f.modified_millis for f in empty_files],
        }
        rows = spark.createDataFrame(pa.table(metadata)).selectExpr(
            "path", "timestamp_millis(millis)", "0L", "X''"
        )
        files = files.filter(
            ~F.substring_index("path", "/", -1).isin([f.name for f in empty_files])
        ).union(rows)

    file_name = F.substring_index("path", "/", -1)
    timestamp_str = F.left(
        F.concat(
            F.regexp_substr(file_name, F.lit(FILE_TIMESTAMP_PATTERN)), F.lit("T000000")
        ),
        F.lit(15),
    )
    return files.select(
        file_name.alias("file_name"),
        F.try_to_timestamp(
            F.concat(timestamp_str, F.lit("Z")), F.lit("yyyyMMdd'T'HHmmssX")
        ).alias("stamp"),
        F.col("modificationTime").alias("modified_at"),
        "path",
        F.col("length").alias("bytes"),
        F.col("content").alias("body"),
    )


def _has_extension(entry: FileStatus, extensions: Sequence[str]) -> bool:
    return entry.is_file and entry.name.lower().endswith(
        tuple(f".{ext}" for ext in extensions)
    )


def _build_extension_glob(extensions: Sequence[str]) -> str:
    case_insensitive_patterns = (
        "".join(f"[{char}{char.upper()}]" for char in ext) for ext in extensions
    )
    return "*.{" + ",".join(case_insensitive_patterns) + "}"


def _extract_file_year() -> Column:
    missing_year_error = F.raise_error(
        F.concat(F.lit("No four-digit year in the file name "), "file_name")
    )
    return F.coalesce(
        F.regexp_substr("file_name", F.lit(FILE_YEAR_PATTERN)), missing_year_error
    )


def _fetched_at() -> Column:
    return F.coalesce("stamp", "modified_at").alias("fetched_at")


def _decode_body() -> Column:
    return F.col("body").cast("string").alias("body")
