"""Zone-level queries for the map and the census charts."""

from pyspark.sql import DataFrame, SparkSession

from blottermap.operators import zone_stats
from blottermap.operators.filters import NO_FILTERS, Filters, filter_zone_month
from blottermap.plans.models import Models
from blottermap.storage.documents import to_feature_collection, write_documents
from blottermap.storage.scratch import checkpoint, new_scratch_path


def demographics(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the offense total, population, poverty, income and primary neighborhood of each populated zone."""
    return zone_stats.demographics(
        _load_zone_mart(spark, data_dir, *filters.grain("neighborhood")), filters
    )


def poverty_vs_rate(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return each populated zone's poverty rate and offenses per 1,000 residents."""
    return zone_stats.poverty_vs_rate(
        _load_zone_mart(spark, data_dir, *filters.grain()), filters
    )


def geo_features(
    spark: SparkSession,
    data_dir: str,
    filters: Filters = NO_FILTERS,
    path: str | None = None,
) -> DataFrame:
    """The map's zones with their figures and boundaries, also written to ``<path>/geo_features.json``."""
    models = Models.from_folder(spark, data_dir)
    mart = models.zone_totals_with_census(filters.grain("neighborhood"))
    features = checkpoint(
        zone_stats.geo_features(mart, models.mapped_geometry(), filters)
    )
    write_documents(
        spark,
        {"geo_features": to_feature_collection(features)},
        path or new_scratch_path(spark, "map"),
    )
    return features


def quantile_classes(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Assign each zone a quantile class for the choropleth map."""
    return zone_stats.quantile_classes(
        _load_zone_mart(spark, data_dir, *filters.grain("neighborhood")), filters
    )


def zone_year_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute offenses per 1,000 residents for each zone and year."""
    return zone_stats.zone_year_rates(_load_zone_mart(spark, data_dir))


def zone_neighborhood_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the crosswalk between zones and neighborhoods, weighted by offense totals."""
    return zone_stats.zone_neighborhood_shares(
        Models.from_folder(spark, data_dir).zone_totals(["neighborhood"])
    )


def join_zone_labels(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the unrounded metrics and primary neighborhood of each zone with offenses, including unpopulated zones."""
    return zone_stats.zone_stats(
        filter_zone_month(
            _load_zone_mart(spark, data_dir, *filters.grain("neighborhood")), filters
        )
    )


def agg_zone_stats(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the offense total and maximum census values of each zone with offenses."""
    return join_zone_labels(spark, data_dir, filters).drop("neighborhood")


def primary_neighborhood(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the neighborhood with the highest total in each zone, excluding null neighborhoods."""
    totals = Models.from_folder(spark, data_dir).zone_totals(
        filters.grain("neighborhood")
    )
    labels = zone_stats.zone_stats(
        filter_zone_month(totals, filters).filter("neighborhood is not null")
    )
    return labels.selectExpr("zcta", "neighborhood as primary_neighborhood")


def join_zone_geometry(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Join the metrics of each zone with offenses to its boundary coordinates."""
    geometry = Models.from_folder(spark, data_dir).mapped_geometry()
    return zone_stats.join_zone_geometry(
        agg_zone_stats(spark, data_dir, filters), geometry
    )


def _load_zone_mart(spark: SparkSession, data_dir: str, *group_cols: str) -> DataFrame:
    return Models.from_folder(spark, data_dir).zone_totals_with_census(group_cols)
