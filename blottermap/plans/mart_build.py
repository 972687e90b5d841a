"""Build and incrementally update the marts from the warehouse's raw tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blottermap.operators import marts
from blottermap.operators.relational import union_all
from blottermap.plans.layout import (
    FRESHNESS,
    HOURLY_ROLLUP,
    MAPPED_GEOMETRY,
    NEIGHBORHOOD_MART,
    OFFENSES,
    ZONE_MART,
    get_source_version,
    source_version_marker,
)
from blottermap.plans.models import Models
from blottermap.storage.scratch import checkpoint
from blottermap.storage.warehouse import Table, Warehouse

BUILDERS = {
    NEIGHBORHOOD_MART: Models.neighborhood_mart,
    ZONE_MART: Models.zone_mart,
    HOURLY_ROLLUP: Models.hourly_rollup,
    FRESHNESS: Models.freshness,
    MAPPED_GEOMETRY: Models.mapped_geometry,
}
MONTHLY_MARTS = (NEIGHBORHOOD_MART, ZONE_MART)
DASHBOARD_TABLES = tuple(BUILDERS)

ZONE_MART_DIMENSIONS = ("zcta_geometry", "acs_zcta", "weather_daily")


def build_marts(
    warehouse: Warehouse, tables: Sequence[Table] = MONTHLY_MARTS
) -> Models:
    """Rebuild ``tables`` in one commit. The returned ``Models`` can register the upstream layers as views."""
    models = Models(warehouse)
    warehouse.commit(
        [table.replace(table.clustered(BUILDERS[table](models))) for table in tables],
        marks={source_version_marker(table): warehouse.version for table in tables},
    )
    return models


def update_zone_mart(warehouse: Warehouse) -> list[date] | None:
    """Incrementally update the zone mart with offense changes since its last build, and return the affected months.

    Only deleted and appended offenses go through the spatial join, and only months whose totals change are rewritten.
    If an incremental update is not possible, for example after a weather load, rebuild the mart and return None.
    """
    source_version = get_source_version(warehouse, ZONE_MART)
    previous = None if source_version is None else warehouse.reopen(source_version)
    if previous is None or not _only_offenses_changed(previous, warehouse):
        build_marts(warehouse, [ZONE_MART])
        return None

    old_folders, new_folders = (
        set(snapshot.folders(OFFENSES.name)) for snapshot in (previous, warehouse)
    )
    if old_folders == new_folders:
        return []
    models = Models(warehouse)
    deleted_df, appended_df = (
        warehouse.read_folders(OFFENSES.name, folders)
        for folders in (old_folders - new_folders, new_folders - old_folders)
    )
    delta_df = checkpoint(_compute_net_delta(models, deleted_df, appended_df))
    months = ZONE_MART.partitions_of(delta_df)
    totals_df = marts.apply_zone_totals_delta(
        warehouse.read_partitions(ZONE_MART.name, months), delta_df
    )
    mart_df = ZONE_MART.clustered(
        marts.zone_mart(totals_df, models.acs, models.monthly_weather)
    )
    warehouse.commit(
        [ZONE_MART.replace_partitions(months, mart_df)],
        marks={source_version_marker(ZONE_MART): warehouse.version},
    )
    return sorted(months)


def _only_offenses_changed(previous: Warehouse, current: Warehouse) -> bool:
    dimensions_unchanged = all(
        previous.folders(name) == current.folders(name) for name in ZONE_MART_DIMENSIONS
    )
    return dimensions_unchanged and previous.stores(OFFENSES.name)


def _compute_net_delta(
    models: Models, deleted_df: DataFrame, appended_df: DataFrame
) -> DataFrame:
    signed_df = union_all(
        [
            deleted_df.withColumn("sign", F.lit(-1)),
            appended_df.withColumn("sign", F.lit(1)),
        ]
    )
    totals_df = marts.zone_totals(
        models.locate(signed_df, keep=("sign",)), weight=F.col("sign")
    )
    return totals_df.filter("offense_count != 0 or offense_rows != 0")
