"""Queries that parse and validate downloads before ingestion.

Each download in ``data_dir`` can be a Parquet table or a subdirectory of landed files. Rejected files are listed
in a scratch directory, whose path is logged in a warning.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blottermap.execution import repartition_if_small
from blottermap.functions import parsing
from blottermap.operators.quality import audit_parser
from blottermap.sources import (
    boundaries,
    census,
    checks,
    gazetteer,
    offense_csv,
    region,
    weather,
)
from blottermap.sources.landed import LandingZone
from blottermap.sources.tables import ParquetTableSource
from blottermap.storage.scratch import report


def scan_offense_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of all valid offense files, with fields as raw strings."""
    records, bad_files = offense_csv.scan_offense_csv(
        _read_input(spark, data_dir, "offense_files")
    )
    report(bad_files.drop("body"), "bad-offense-files")
    return records


def check_offense_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each offense file and its download run."""
    return offense_csv.check_offense_files(
        _read_input(spark, data_dir, "offense_files")
    )


def scan_region_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zones that overlap any of the region's states."""
    return region.scan_region_zones(_read_input(spark, data_dir, "zone_county_lines"))


def scan_zipped_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of the text file in each gazetteer archive."""
    return gazetteer.scan_zipped_text(
        _read_and_report(spark, data_dir, "gazetteer_files")
    )


def scan_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the region's zone label points from all gazetteer archives."""
    return gazetteer.scan_gazetteer(
        _read_input(spark, data_dir, "gazetteer_files"),
        scan_region_zones(spark, data_dir),
    )


def scan_acs_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the region's census measures from all valid responses."""
    return census.scan_acs_json(
        _read_and_report(spark, data_dir, "acs_files"),
        scan_region_zones(spark, data_dir),
    )


def parse_acs_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw measure in the national census responses with its parsed value."""
    raw_acs = census.scan_acs_text(_read_input(spark, data_dir, "acs_files"))

    def parse_measure(raw_value: Column) -> Column:
        parse_exprs = (
            F.when(
                F.col("column_name") == name,
                parsing.parse_acs_int(raw_value, data_type),
            )
            for name, data_type in census.MEASURE_TYPES.items()
        )
        return F.coalesce(*parse_exprs)

    return audit_parser(raw_acs, list(census.MEASURE_TYPES), parse_measure)


def normalize_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all national boundary features as multipolygons."""
    features = repartition_if_small(_read_input(spark, data_dir, "boundary_features"))
    return boundaries.normalize_geometry(boundaries.scan_national_features(features))


def join_region_semi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the national census rows to the region, leaving values as raw strings."""
    national_acs = census.scan_acs_text(_read_input(spark, data_dir, "acs_files"))
    return region.filter_to_region(national_acs, scan_region_zones(spark, data_dir))


def scan_zone_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the region's multipolygons from the national boundary release."""
    features = _read_and_report(spark, data_dir, "boundary_features")
    return boundaries.scan_zone_features(features, scan_region_zones(spark, data_dir))


def scan_weather_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily observations from all valid weather responses."""
    return weather.scan_weather_json(_read_and_report(spark, data_dir, "weather_files"))


def check_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the dimension downloads, flagging HTML pages and truncated or empty payloads."""
    return checks.check_payloads(_read_dimension_downloads(spark, data_dir))


def check_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each dimension download for null and duplicate keys."""
    batches = checks.parse_downloads(
        _read_dimension_downloads(spark, data_dir), scan_region_zones(spark, data_dir)
    )
    return checks.check_keys(batches)


def missing_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the census years that are published but not yet stored."""
    return census.missing_vintages(
        _read_input(spark, data_dir, "acs_files"),
        _read_input(spark, data_dir, "acs_zcta"),
    )


def _read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    landing_zone = LandingZone(spark, data_dir)
    return (
        landing_zone if landing_zone.has(name) else ParquetTableSource(spark, data_dir)
    ).read(name)


def _read_and_report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    files = _read_input(spark, data_dir, name)
    report(checks.check_payloads({name: files}).filter("not ok"), "rejected-downloads")
    return files


def _read_dimension_downloads(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame]:
    return {
        name: _read_input(spark, data_dir, name) for name in checks.PAYLOAD_VALIDATORS
    }
