"""Write JSON documents for the dashboard.

Executors serialize and write the items in order. The part files are then concatenated as a byte stream, so no process
holds a whole document in memory.
"""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blottermap.execution import run_in_parallel
from blottermap.functions.json_text import geojson_feature, to_json_with_nulls
from blottermap.storage.files import HadoopDirectory
from blottermap.storage.scratch import new_scratch_path

SEPARATOR = ","


@dataclass(frozen=True)
class JsonDocument:
    """Serialized JSON values in an ``item`` column, with the prefix and suffix that enclose them."""

    items: DataFrame
    opening: str = "["
    closing: str = "]"


def to_json_array(df: DataFrame) -> JsonDocument:
    """Build a JSON array with one object per row, including null fields."""
    return JsonDocument(
        df.select(to_json_with_nulls(F.struct(*df.columns)).alias("item"))
    )


def to_feature_collection(df: DataFrame) -> JsonDocument:
    """Build one GeoJSON feature per row. ``geometry`` holds GeoJSON text, and the other columns become properties."""
    properties = F.struct(*df.drop("geometry").columns)
    features = df.select(geojson_feature(properties, F.col("geometry")).alias("item"))
    return JsonDocument(features, '{"type":"FeatureCollection","features":[', "]}")


def write_documents(
    spark: SparkSession, documents: dict[str, JsonDocument], path: str
) -> None:
    """Write each document to a temporary file, then rename it to ``<path>/<name>.json`` once all are complete."""
    output_dir = HadoopDirectory(spark, path)
    scratch_dir = HadoopDirectory(spark, new_scratch_path(spark, "documents"))

    def write_temp_file(name: str) -> str:
        document = documents[name]
        temp_name = f"_{name}.{uuid4().hex}.draft"
        document.items.select(F.concat(F.lit(SEPARATOR), "item")).write.text(
            scratch_dir.path_of(name), compression="none"
        )
        part_files = [
            part for part in scratch_dir.names(name) if part.startswith("part-")
        ]
        part_files.sort(key=lambda part: int(part.split("-")[1]))
        part_paths = [scratch_dir.path_of(f"{name}/{part}") for part in part_files]
        output_dir.concatenate(
            temp_name,
            document.opening,
            part_paths,
            document.closing,
            skip_bytes=len(SEPARATOR),
        )
        return temp_name

    temp_names = dict(
        zip(documents, run_in_parallel(spark, write_temp_file, documents))
    )
    run_in_parallel(
        spark,
        lambda name: output_dir.publish(temp_names[name], f"{name}.json"),
        documents,
    )
