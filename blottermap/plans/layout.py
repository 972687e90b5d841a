"""Definitions and partitioning of the warehouse's batch tables."""

from collections.abc import Iterable

from pyspark.sql import functions as F

from blottermap.execution import repartition_if_small
from blottermap.functions.parsing import label_year
from blottermap.storage.warehouse import Change, Table, Warehouse

# A reload replaces the rows whose label ends in its year, so partitioning by that year avoids rewriting existing rows.
OFFENSES = Table(
    "offenses", "label_year", lambda: label_year(F.col("report_month_year"))
)
CASELESS_RECORDS = Table("caseless_records")
QUARANTINED_OFFENSES = Table("quarantined_offenses")

NEIGHBORHOOD_MART = Table("mart_neighborhood", "report_month")
ZONE_MART = Table("mart_zone", "month_start")
HOURLY_ROLLUP = Table("hourly_rollup")
FRESHNESS = Table("freshness")
MAPPED_GEOMETRY = Table("mapped_geometry")
FILTER_CUBE = Table("filter_cube")

# Lookup tables for the spatial join, written whenever boundaries are loaded. The marker stores the grid settings.
GRID_INTERIORS = Table("zone_grid_interiors")
GRID_BORDERS = Table("zone_grid_borders")
GRID_MARKER = "zone_grid"


def source_version_marker(table: Table) -> str:
    return f"{table.name}_built_from"


def get_source_version(warehouse: Warehouse, table: Table) -> int | None:
    """Return the warehouse version that ``table`` was built from, if recorded."""
    return warehouse.marks.get(source_version_marker(table))


def raw_table(name: str) -> Table:
    return OFFENSES if name == OFFENSES.name else Table(name)


def imports_from_base(warehouse: Warehouse, table_names: Iterable[str]) -> list[Change]:
    """Return the changes that import the given raw tables into the warehouse, skipping those it already stores."""
    missing = {
        raw_table(name): warehouse.read(name)
        for name in table_names
        if not warehouse.stores(name)
    }
    return [
        table.replace(repartition_if_small(df) if table == OFFENSES else df)
        for table, df in missing.items()
    ]
