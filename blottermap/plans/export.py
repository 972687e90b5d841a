"""Export each dashboard query result as a JSON document for static hosting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blottermap.operators.filters import NO_FILTERS, Filters
from blottermap.plans.layout import get_source_version
from blottermap.plans.mart_build import DASHBOARD_TABLES, build_marts
from blottermap.plans.serving import run_all_dashboard_queries
from blottermap.storage.documents import (
    to_feature_collection,
    to_json_array,
    write_documents,
)
from blottermap.storage.warehouse import Warehouse


def export_dashboard(
    warehouse: Warehouse, path: str, filters: Filters = NO_FILTERS
) -> list[str]:
    """Write ``<path>/<query>.json`` for every query, overwriting any previous export, and return the query names.

    The dashboard tables are rebuilt first unless they were all built from the same warehouse version.
    """
    source_versions = {
        get_source_version(warehouse, table) for table in DASHBOARD_TABLES
    }
    if None in source_versions or len(source_versions) > 1:
        build_marts(warehouse, DASHBOARD_TABLES)
    documents = {
        name: (
            to_feature_collection(df) if "geometry" in df.columns else to_json_array(df)
        )
        for name, df in run_all_dashboard_queries(warehouse, filters).items()
    }
    write_documents(warehouse.spark, documents, path)
    return list(documents)


def summarize_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the exported documents and return the item count and sum of totals for each."""
    array_schema = "array<struct<total: bigint, total_offenses: bigint>>"
    geojson_schema = "features array<struct<properties: struct<total: bigint, total_offenses: bigint>>>"
    parsed = F.when(F.col("value").startswith("["), F.from_json("value", array_schema))
    return (
        spark.read.text(path, wholetext=True, pathGlobFilter="*.json")
        .select(
            F.substring_index("_metadata.file_name", ".", 1).alias("document"),
            F.posexplode_outer(
                parsed.otherwise(
                    F.from_json("value", geojson_schema)["features"]["properties"]
                )
            ),
        )
        .groupBy("document")
        .agg(
            F.count("pos").alias("item_count"),
            F.sum(F.coalesce("col.total", "col.total_offenses")).alias("total"),
        )
    )
