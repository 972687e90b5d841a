"""Parse and validate the GeoJSON features of the national zone boundaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blottermap.functions.json_text import (
    is_json,
    multipolygon_from_geojson,
    parse_json,
)
from blottermap.functions.parsing import strip_whitespace
from blottermap.sources.region import filter_to_region

# The feature property that holds the zone code.
ZONE_PROPERTY = "ZCTA5CE20"

FEATURE_SCHEMA = f"properties struct<{ZONE_PROPERTY}: string>, geometry struct<type: string, coordinates: string>"


def scan_national_features(features: DataFrame) -> DataFrame:
    """Return the zone code, geometry ``kind`` and raw ``coordinates`` of each valid polygon or multipolygon feature."""
    feature_json = F.col("feature_json")
    parsed = F.when(
        is_json(feature_json, "{"), F.array(parse_json(feature_json, FEATURE_SCHEMA))
    )
    return (
        features.select("feature_no", F.inline(parsed))
        .select(
            "feature_no",
            strip_whitespace(F.col("properties")[ZONE_PROPERTY]).alias("zcta"),
            F.col("geometry.type").alias("kind"),
            "geometry.coordinates",
        )
        .filter(F.col("kind").isin("Polygon", "MultiPolygon") & (F.col("zcta") != ""))
    )


def normalize_geometry(national_features: DataFrame) -> DataFrame:
    """Parse the coordinates into a multipolygon ``geom`` column. Geometries are not reprojected or repaired."""
    geom = multipolygon_from_geojson(F.col("kind"), F.col("coordinates"))
    return national_features.withColumn("geom", geom).drop("kind", "coordinates")


def scan_zone_features(features: DataFrame, region: DataFrame) -> DataFrame:
    """Return the region's multipolygons, filtering to the region before parsing coordinates."""
    return normalize_geometry(
        filter_to_region(scan_national_features(features), region)
    )


def judge_boundary_release(features: DataFrame) -> DataFrame:
    """Validate the boundary release and return one row with its rejection ``reason`` (null if valid)."""
    return features.select(F.when(F.count("*") == 0, "no features").alias("reason"))
