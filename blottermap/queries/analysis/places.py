"""Spatial analyses of offense locations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blottermap.execution import run_in_parallel, repartition_if_small
from blottermap.operators import (
    changes,
    density,
    emerging,
    estimates,
    imputation,
    near_repeats,
    neighbors,
    proximity,
)
from blottermap.operators.nowcast import is_reported_before_load
from blottermap.operators.staging import stage_offenses
from blottermap.operators.zone_stats import zone_rates
from blottermap.plans.models import Models
from blottermap.sources.boundaries import scan_zone_features
from blottermap.sources.region import scan_region_zones
from blottermap.storage.scratch import checkpoint


def rezone_offenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how the downloaded boundary release would reassign offenses between zones."""
    models = Models.from_folder(spark, data_dir)
    region = scan_region_zones(models.tables.read("zone_county_lines"))
    new_geometry = checkpoint(
        scan_zone_features(models.tables.read("boundary_features"), region)
    )
    return changes.summarize_zone_reassignments(
        models.offenses,
        *run_in_parallel(spark, models.grid_for, [models.geometry, new_geometry])
    )


def nearest_zone_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest zone for each offense location outside all zone boundaries."""
    models = Models.from_folder(spark, data_dir)
    return proximity.nearest_zone_fallback(
        models.offenses, models.zone_grid, models.zone_points
    )


def zone_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of adjacent zones."""
    return neighbors.zone_adjacency(Models.from_folder(spark, data_dir).geometry)


def rate_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the spatial autocorrelation of zone rates to find clusters of high or low rates."""
    return neighbors.rate_autocorrelation(
        _load_zone_rates(spark, data_dir), zone_adjacency(spark, data_dir)
    )


def smooth_zone_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the map's offense rates over adjacent zones."""
    return neighbors.smooth_zone_rates(
        _load_zone_rates(spark, data_dir), zone_adjacency(spark, data_dir)
    )


def map_tile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count offenses per web map tile, at zoom levels from region to street."""
    return density.map_tile_counts(Models.from_folder(spark, data_dir).offenses)


def hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster connected high-density grid cells into hotspots."""
    return density.hotspot_clusters(Models.from_folder(spark, data_dir).offenses)


def emerging_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find space-time clusters of zones and months with more offenses than population, season and weather predict."""
    models = Models.from_folder(spark, data_dir)
    last_report = models.offenses.select(
        F.max(F.when(is_reported_before_load(), F.col("report_date")))
    ).first()[0]
    totals = models.zone_totals(by=())
    locations = emerging.zone_locations(models.zone_points, models.geometry)
    return emerging.emerging_hotspots(
        totals, models.acs, models.weather, locations, last_report=last_report
    )


def near_repeat_offenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incidents that follow another of the same category within 200 meters and 14 days."""
    offenses = repartition_if_small(Models.from_folder(spark, data_dir).raw_offenses)
    return near_repeats.near_repeat_offenses(stage_offenses(offenses))


def sample_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted sample of 100 offenses per zone, small enough to plot."""
    models = Models.from_folder(spark, data_dir)
    return estimates.sample_map_points(
        models.zoned_offenses, estimates.zone_sizes(models.offenses, models.zone_grid)
    )


def impute_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict neighborhoods from coordinates for unlabeled and held-out rows."""
    return imputation.impute_neighborhood(Models.from_folder(spark, data_dir).offenses)


def _load_zone_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_rates(
        Models.from_folder(spark, data_dir).zone_totals_with_census(by=())
    )
