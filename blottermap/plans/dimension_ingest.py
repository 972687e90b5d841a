"""Ingest the four dimension tables: boundaries, label points, census vintages and weather."""

import logging
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blottermap.execution import run_in_parallel
from blottermap.plans.layout import (
    GRID_BORDERS,
    GRID_INTERIORS,
    GRID_MARKER,
    imports_from_base,
    raw_table,
)
from blottermap.plans.models import Models
from blottermap.schemas import RAW_TABLES
from blottermap.sources.census import missing_vintages, expected_vintages
from blottermap.sources.checks import (
    DIMENSIONS,
    DownloadValidationError,
    check_keys,
    check_payloads,
    parse_downloads,
    read_required_download,
)
from blottermap.sources.region import REGION_STATES, scan_region_zones
from blottermap.sources.tables import TableSource, read_or_empty
from blottermap.storage.scratch import checkpoint
from blottermap.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DimensionLoadResult:
    """Summary of a dimension load. ``loaded_at`` is the ``_loaded_at`` value of the rows written."""

    tables: list[str]
    vintages: list[str]
    loaded_at: datetime


def ingest_dimensions(
    warehouse: Warehouse,
    downloads: TableSource,
    full_refresh: bool = False,
    states: Sequence[str] = REGION_STATES,
) -> DimensionLoadResult:
    """Update the dimension tables atomically, or raise ``DownloadValidationError`` and leave them unchanged.

    Weather is always overwritten. Boundaries and label points are overwritten together, and only if either is empty.
    Missing census vintages are appended. ``full_refresh`` overwrites everything. Downloads that are not needed are
    skipped, so they cannot fail validation. New boundaries are also stored as a zone grid.
    """
    spark = warehouse.spark
    loaded_at = datetime.now(UTC)
    inputs, vintages = _select_downloads_to_load(warehouse, downloads, full_refresh)
    region = (
        scan_region_zones(inputs["zone_county_lines"], states)
        if "zone_county_lines" in inputs
        else None
    )

    # Checkpoint the batches so that the rows written are exactly the rows that were validated.
    parsed = parse_downloads(inputs, region)
    payload_checks_df, *batch_dfs = run_in_parallel(
        spark, checkpoint, [check_payloads(inputs), *parsed.values()]
    )
    batches = dict(zip(parsed, batch_dfs))
    _validate_downloads(payload_checks_df, check_keys(batches))

    writes = imports_from_base(
        warehouse, [name for name in DIMENSIONS if name not in batches]
    )
    for name, batch_df in batches.items():
        output_df = batch_df.withColumn("_loaded_at", F.lit(loaded_at)).select(
            RAW_TABLES[name].names
        )
        should_append = name == "acs_zcta" and not full_refresh
        writes.append(
            raw_table(name).append(output_df)
            if should_append
            else raw_table(name).replace(output_df)
        )
    markers = {}
    if "zcta_geometry" in batches:
        grid = Models(warehouse).grid_for(batches["zcta_geometry"])
        writes += [
            GRID_INTERIORS.replace(grid.interiors),
            GRID_BORDERS.replace(grid.borders),
        ]
        markers[GRID_MARKER] = {
            "cells_per_degree": grid.cells_per_degree,
            "fits_broadcast": grid.fits_broadcast,
        }
    warehouse.commit(writes, markers)

    log.info(
        "Loaded %s; census vintages: %s",
        ", ".join(batches),
        ", ".join(vintages) or "none",
    )
    return DimensionLoadResult(list(batches), vintages, loaded_at)


def _select_downloads_to_load(
    warehouse: Warehouse, downloads: TableSource, full_refresh: bool
) -> tuple[dict[str, DataFrame], list[str]]:
    """Return the files to load, keyed by download table, and the census vintages they include."""
    inputs = {"weather_files": _select_latest_file(downloads, "weather_files")}
    if full_refresh or any(
        warehouse.read(name).isEmpty() for name in ("zcta_geometry", "zcta_reference")
    ):
        inputs["boundary_features"] = read_required_download(
            downloads, "boundary_features"
        )
        inputs["gazetteer_files"] = _select_latest_file(downloads, "gazetteer_files")
    vintages = _select_vintages_to_load(warehouse, downloads, full_refresh)
    if vintages:
        inputs["acs_files"] = downloads.read("acs_files").filter(
            F.col("acs_year").isin(vintages)
        )
    if vintages or "boundary_features" in inputs:
        inputs["zone_county_lines"] = read_required_download(
            downloads, "zone_county_lines"
        )
    return inputs, vintages


def _select_latest_file(downloads: TableSource, table_name: str) -> DataFrame:
    files_df = read_required_download(downloads, table_name)
    latest = (
        files_df.select("fetched_at", "file_name")
        .orderBy(F.desc("fetched_at"), F.desc("file_name"))
        .first()
    )
    if latest is None:
        raise DownloadValidationError(f"{table_name}: no download")
    return files_df.filter(F.col("file_name") == latest.file_name)


def _select_vintages_to_load(
    warehouse: Warehouse, downloads: TableSource, full_refresh: bool
) -> list[str]:
    files_df = read_or_empty(warehouse.spark, downloads, "acs_files")
    years_df = (
        expected_vintages(files_df)
        if full_refresh
        else missing_vintages(files_df, warehouse.read("acs_zcta"))
    )
    vintage_files = years_df.join(
        files_df.select("acs_year", "file_name"), "acs_year", "left"
    ).collect()
    file_counts = Counter(
        row.acs_year for row in vintage_files if row.file_name is not None
    )
    invalid_years = sorted(
        {row.acs_year for row in vintage_files if file_counts[row.acs_year] != 1}
    )
    if invalid_years:
        raise DownloadValidationError(
            f"acs_files: not exactly one download for {', '.join(invalid_years)}"
        )
    return sorted(file_counts)


def _validate_downloads(payload_checks_df: DataFrame, key_checks_df: DataFrame) -> None:
    key_error_sql = "format_string('%d incomplete rows and %d repeated keys', null_rows, repeated_keys)"
    results_df = payload_checks_df.union(
        key_checks_df.selectExpr("table_name", "file_name", "ok", key_error_sql)
    )
    errors = (
        results_df.filter("not ok")
        .selectExpr("concat_ws(': ', source_table, file_name, reason)")
        .collect()
    )
    if errors:
        raise DownloadValidationError("; ".join(sorted(error[0] for error in errors)))
