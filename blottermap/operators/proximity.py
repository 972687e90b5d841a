"""Exact nearest-neighbor search for zone label points, with no distance limit.

Query points are grouped into hierarchical grid cells. Each occupied cell inherits its parent's candidates and prunes
those that cannot be nearest to any of its points, so each point is ultimately compared with only a few labels.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blottermap.functions.sphere import AXES, to_cartesian, great_circle_m, length
from blottermap.operators.relational import join_around_hot_keys
from blottermap.operators.staging import filter_valid_coordinates
from blottermap.operators.zoning import ZoneGrid, assign_zones
from blottermap.storage.scratch import checkpoint

# Cell sizes in degrees, from coarsest to finest. Each evenly divides the previous one.
CELL_SIZES = (256.0, 4.0, 1 / 4, 1 / 64)
CELL_KEY = ["square_x", "square_y"]
ROUNDING_TOLERANCE_M = 0.01


def nearest_zones(
    points: DataFrame, labels: DataFrame, lat: str, lon: str, k: int = 1
) -> DataFrame:
    """Add ``nearest``: the ``distance_m`` and ``zcta`` of the ``k`` nearest label points. Ties go to the lowest ZCTA.

    ``points`` must have valid coordinates, and are read several times. ``nearest`` is null if there are no labels.
    """
    position = to_cartesian("intpt_lat", "intpt_lon")
    label = F.struct(
        "zcta", "intpt_lat", "intpt_lon", *(position[axis].alias(axis) for axis in AXES)
    )
    quadrants = [
        F.struct(*(F.lit(i).cast("bigint") for i in pair))
        for pair in product((-1, 0), repeat=2)
    ]
    candidates = labels.select(
        label.alias("label"), F.inline(F.array(*quadrants)).alias(*CELL_KEY)
    )
    coords = points.select(lat, lon).withColumns(to_cartesian(lat, lon))
    for parent_size, size in zip(CELL_SIZES, CELL_SIZES[1:]):
        candidates = _prune_candidates(
            candidates, _bounding_spheres(coords, lat, lon, size), parent_size / size, k
        )

    labels_by_cell = candidates.groupBy(CELL_KEY).agg(
        F.collect_list("label").alias("labels")
    )
    cell_points = points.withColumns(_cell_columns(lat, lon, CELL_SIZES[-1]))

    def measure_distance(label: Column) -> Column:
        distance = great_circle_m(
            F.col(lat), F.col(lon), label["intpt_lat"], label["intpt_lon"]
        )
        return F.struct(distance.alias("distance_m"), label["zcta"].alias("zcta"))

    nearest = F.slice(F.sort_array(F.transform("labels", measure_distance)), 1, k)
    return join_around_hot_keys(cell_points, labels_by_cell, CELL_KEY).select(
        *points.columns, nearest.alias("nearest")
    )


def nearest_zone_fallback(
    staged: DataFrame, grid: ZoneGrid, labels: DataFrame
) -> DataFrame:
    """Find the nearest zone for each distinct offense location that lies outside all zone boundaries."""
    geocoded = filter_valid_coordinates(staged)
    points = geocoded.groupBy("open_data_lat", "open_data_lon").agg(
        F.count("*").alias("row_count")
    )
    unmatched = checkpoint(
        assign_zones(points, grid).filter("zcta is null").drop("zcta")
    )
    return nearest_zones(
        unmatched, labels, "open_data_lat", "open_data_lon"
    ).selectExpr(
        *unmatched.columns,
        "nearest[0].zcta as nearest_zcta",
        "nearest[0].distance_m as distance_m",
    )


def _cell_columns(lat: str, lon: str, cell_size: float) -> dict[str, Column]:
    return {
        "square_x": F.floor(F.col(lon) / cell_size),
        "square_y": F.floor(F.col(lat) / cell_size),
    }


def _bounding_spheres(
    points: DataFrame, lat: str, lon: str, cell_size: float
) -> DataFrame:
    """Return the center and ``radius`` of a bounding sphere around the points of each occupied cell."""
    center = [((F.min(axis) + F.max(axis)) / 2).alias(axis) for axis in AXES]
    radius = length(*(F.max(axis) - F.min(axis) for axis in AXES)) / 2
    return (
        points.withColumns(_cell_columns(lat, lon, cell_size))
        .groupBy(CELL_KEY)
        .agg(*center, radius.alias("radius"))
    )


def _prune_candidates(
    candidates: DataFrame, spheres: DataFrame, size_ratio: float, k: int
) -> DataFrame:
    """For each bounding sphere, keep the parent cell's candidates that can be among the ``k`` nearest to a point in it.

    A label can displace one of the center's ``k`` nearest only if their perpendicular bisector intersects the sphere,
    that is, if their squared distances to the center differ by at most the diameter times their distance ``apart``.
    """
    parent_candidates = candidates.selectExpr(
        "square_x as parent_x", "square_y as parent_y", "label"
    )
    is_child = F.expr(
        f"floor(square_x / {size_ratio}D) = parent_x and floor(square_y / {size_ratio}D) = parent_y"
    )
    running_window = (
        Window.partitionBy(CELL_KEY)
        .orderBy("gap", "zcta")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    dist = F.col("gap")
    kth_dist = F.col("kth_gap")
    dist_to_nearest = F.col("to_nearest")

    def max_over_top_k(value: Column) -> Column:
        return F.max(F.when(F.col("place") <= k, value)).over(running_window)

    return (
        spheres.join(parent_candidates, is_child)
        .select(
            "*",
            "label.zcta",
            length(*(F.col(axis) - F.col(f"label.{axis}") for axis in AXES)).alias(
                "gap"
            ),
        )
        .withColumns(
            {
                "place": F.row_number().over(running_window),
                "nearest": F.first("label").over(running_window),
            }
        )
        .withColumn(
            "to_nearest",
            length(*(F.expr(f"label.{axis} - nearest.{axis}") for axis in AXES)),
        )
        .withColumns(
            {
                "kth_gap": max_over_top_k(dist),
                "apart": dist_to_nearest + max_over_top_k(dist_to_nearest),
            }
        )
        .withColumn(
            "allowance", 2 * F.col("radius") * F.least("apart", dist + kth_dist)
        )
        .filter(
            (dist - kth_dist - ROUNDING_TOLERANCE_M) * (dist + kth_dist)
            <= F.col("allowance")
        )
        .select(*CELL_KEY, "label")
    )
