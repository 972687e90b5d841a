"""Offense density on regular grids, independent of zone and neighborhood boundaries."""

from math import pi

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blottermap.functions.measures import offense_total
from blottermap.operators.relational import join_around_hot_keys
from blottermap.operators.staging import filter_valid_coordinates
from blottermap.storage.scratch import checkpoint

MIN_ZOOM = 8
MAX_ZOOM = 16
MAX_TILE_LATITUDE = 85

CELLS_PER_DEGREE = 512

# A cell's id packs both coordinates so that ids sort like (cell_x, cell_y).
AXIS_BITS = 24
AXIS_ORIGIN = 2 ** (AXIS_BITS - 1)
FORWARD_NEIGHBORS = ((0, 1), (1, -1), (1, 0), (1, 1))

# Components are first merged within tiles of 2**8 cells per side. Each pass multiplies the side length by 2**4.
FIRST_TILE_BITS = 8
TILE_GROWTH_BITS = 4


def map_tile_counts(
    staged: DataFrame, min_zoom: int = MIN_ZOOM, max_zoom: int = MAX_ZOOM
) -> DataFrame:
    """Return row counts and totals per Web Mercator tile, aggregated once at ``max_zoom`` and then rolled up."""
    lat = F.col("open_data_lat")
    lon = F.col("open_data_lon")
    tiles_per_axis = 2**max_zoom
    max_zoom_tiles = (
        filter_valid_coordinates(staged)
        .filter((F.abs(lat) <= MAX_TILE_LATITUDE) & (lon < 180))
        .groupBy(
            F.least(
                F.floor(tiles_per_axis * (lon + 180) / 360), F.lit(tiles_per_axis - 1)
            )
            .cast("int")
            .alias("x"),
            F.floor(tiles_per_axis * (1 - F.asinh(F.tan(F.radians(lat))) / pi) / 2)
            .cast("int")
            .alias("y"),
        )
        .agg(F.count("*").alias("row_count"), offense_total().alias("total"))
    )
    return (
        max_zoom_tiles.withColumn(
            "zoom", F.explode(F.lit(list(range(min_zoom, max_zoom + 1))))
        )
        .groupBy(
            "zoom",
            *(
                F.expr(f"shiftright({axis}, {max_zoom} - zoom)").alias(f"tile_{axis}")
                for axis in "xy"
            ),
        )
        .agg(F.sum("row_count").alias("row_count"), F.sum("total").alias("total"))
    )


def hotspot_clusters(
    staged: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Return the cells whose total is above the mean, each with its connected component of such cells."""
    x, y = (
        F.floor(cells_per_degree * F.col(name)) + AXIS_ORIGIN
        for name in ("open_data_lon", "open_data_lat")
    )
    cell_id = (F.shiftleft(x, AXIS_BITS) + y).alias("cell")
    cells = checkpoint(
        filter_valid_coordinates(staged)
        .groupBy(cell_id)
        .agg(offense_total().alias("total"))
    )
    # Integer division is safe: an integer exceeds the mean if and only if it exceeds the floor of the mean.
    dense_cells = cells.filter(
        F.col("total")
        > F.lit(cells.selectExpr("sum(total) div nullif(count(*), 0)").first()[0])
    )

    labelled = checkpoint(label_connected_cells(dense_cells))
    hotspots = labelled.groupBy("root").agg(
        F.count("*").alias("hotspot_cells"), F.sum("total").alias("hotspot_total")
    )
    return join_around_hot_keys(labelled, hotspots, ["root"]).select(
        *_unpack_coordinates("cell", "cell"),
        "total",
        *_unpack_coordinates("root", "hotspot"),
        "hotspot_cells",
        "hotspot_total",
    )


def label_connected_cells(cells: DataFrame) -> DataFrame:
    """Add a ``root`` column holding the smallest cell id in each cell's connected component.

    Tiles are labelled independently. A cell labelled differently by two tiles creates an edge between those labels,
    and only these edges enter the next pass, which uses larger tiles. A task therefore holds one small tile or the
    cross-tile edges within a large one, and the number of passes is bounded by the grid extent, not by path length.
    """
    neighbor_offsets = F.lit([(dx << AXIS_BITS) + dy for dx, dy in FORWARD_NEIGHBORS])
    edges = (
        cells.select(
            F.col("cell").alias("a"), F.explode(neighbor_offsets).alias("step")
        )
        .selectExpr("a as place", "a", "a + step as b")
        .join(cells.selectExpr("cell as b"), "b", "left_semi")
    )
    labelled = cells.withColumn("root", F.col("cell"))
    for tile_bits in range(
        FIRST_TILE_BITS, AXIS_BITS + TILE_GROWTH_BITS, TILE_GROWTH_BITS
    ):
        nodes = checkpoint(
            _label_tiles(edges, tile_bits)
            .groupBy("node")
            .agg(F.collect_set("label").alias("labels"))
        )
        root_mapping = nodes.selectExpr("node as root", "array_min(labels) as merged")
        labelled = (
            labelled.join(root_mapping, "root", "left")
            .withColumn("root", F.coalesce("merged", "root"))
            .drop("merged")
        )
        edges = nodes.selectExpr(
            "node as place", "array_min(labels) as a", "explode(labels) as b"
        ).filter("a != b")
        if edges.isEmpty():
            break
    return labelled


def _label_tiles(edges: DataFrame, tile_bits: int) -> DataFrame:
    """Label each ``node`` with the smallest node in its connected component, separately for each tile's edges."""

    # Nested so that it is pickled by value and executors don't need to import this package.
    def label_components(tile: pa.Table) -> pa.Table:
        nodes, endpoints = np.unique(
            np.concatenate([tile["a"], tile["b"]]), return_inverse=True
        )
        endpoints = endpoints.reshape(2, -1)
        parent = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(parent, parent[parent]):
                parent = parent[parent]
            endpoints = parent[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        return pa.table({"node": nodes, "label": nodes[parent]})

    tile_mask = (2**tile_bits - 1) * (2**AXIS_BITS + 1)
    tiled_edges = edges.withColumn("tile", F.col("place").bitwiseOR(tile_mask))
    return tiled_edges.groupBy("tile").applyInArrow(
        label_components, "node bigint, label bigint"
    )


def _unpack_coordinates(cell_column: str, prefix: str) -> list[Column]:
    coordinates = {
        "x": F.shiftright(cell_column, AXIS_BITS),
        "y": F.col(cell_column) % 2**AXIS_BITS,
    }
    return [
        (value - AXIS_ORIGIN).cast("int").alias(f"{prefix}_{axis}")
        for axis, value in coordinates.items()
    ]
