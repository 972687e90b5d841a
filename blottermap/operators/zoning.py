"""Point-in-polygon join: assign each point to the zone that covers it.

The boundaries are indexed on a square grid as two lookup tables, each with at most one match per point:

* *interiors* lists the cells that lie entirely inside a zone. Points in these cells need no geometry test.
* *borders* holds, for each cell that a boundary passes through, only the edges near that cell. The rest of the
  polygon is summarized by the parity of its edges to the east (see Nehab and Hoppe, "Random-Access Rendering of
  General Vector Graphics", 2008), so the even-odd test reads only a few edges regardless of polygon complexity.

Points are equi-joined to both tables. There is no fan-out or re-aggregation, so the input needs no unique key and
can be a stream. When the lookups are small enough to broadcast, points are not shuffled either, so hotspots cause
no skew. Larger lookups use a salted shuffle join.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blottermap.execution import run_in_parallel
from blottermap.operators.relational import with_pushdown_barrier
from blottermap.storage.scratch import checkpoint

MAX_BROADCAST_BYTES = 384 * 2**20
BYTES_PER_ENTRY = 192
SHUFFLE_SALTS = 64

# The join key is a strip: STRIP_CELLS consecutive cells in one grid row, addressed by a bitmask.
STRIP_BITS = 4
STRIP_CELLS = 2**STRIP_BITS

# Candidate resolutions in cells per degree, finest first. A finer grid has more lookup entries to build but fewer
# edges to test per point, so the entry budget grows with both the edge count and the point count.
RESOLUTIONS = tuple(2.0**exponent for exponent in range(14, -7, -1))
MIN_ENTRIES = 1_000
ENTRIES_PER_EDGE = 3
POINTS_PER_ENTRY = 10
ENTRIES_PER_TASK = 60_000

# ``state`` is the accumulator over a ring's edges: bit 0 is set if the ring encloses the point (_x, _y), and bit 1
# if the point lies on the ring.
_WEST_OF_EDGE = "(e.x2 - e.x1) * (_y - e.y1) - (e.y2 - e.y1) * (_x - e.x1)"
_NEXT_RING_STATE = f"""
    if(e.exit_y > _y, 1, 0) ^ case
        when _y < e.y1 or _y > e.y2 then state
        when {_WEST_OF_EDGE} > 0 then if(_y < e.y2, state ^ 1, state)
        when _x <= greatest(e.x1, e.x2) and _x >= least(e.x1, e.x2) and {_WEST_OF_EDGE} = 0 then state | 2
        else state
    end
"""
# A point's *depth* in a polygon is 1 if it is inside or on the exterior ring, minus 1 for each hole that strictly
# contains it. The polygon covers exactly the points of depth 1, even with multiple or overlapping holes.
_RING_DEPTH = f"""
    aggregate(
        ring.edges, ring.parity, (state, e) -> {_NEXT_RING_STATE},
        state -> if(state = 1 or state > 1 and ring.sign = 1, ring.sign, 0)
    )
"""
_COVERING_PIECES = f"""
    filter(_pieces, piece -> aggregate(piece.rings, piece.depth, (depth, ring) -> depth + {_RING_DEPTH}) = 1)
"""


@dataclass(frozen=True)
class ZoneGrid:
    """Grid index of zone boundaries, used by ``assign_zones``."""

    interiors: DataFrame
    borders: DataFrame
    cells_per_degree: float
    fits_broadcast: bool

    def materialized(self) -> "ZoneGrid":
        """Return a copy with both lookups checkpointed, for reuse across queries or streaming micro-batches."""
        interiors_df, borders_df = run_in_parallel(
            self.borders.sparkSession, checkpoint, (self.interiors, self.borders)
        )
        return replace(self, interiors=interiors_df, borders=borders_df)


@dataclass(frozen=True)
class _EdgeStats:
    """Sums over all edges, in degrees, used to estimate the lookup size at any grid resolution."""

    edges: int
    edge_span: float
    edge_area: float
    enclosed_area: float

    def likely_entries(self, scale: float) -> float:
        return (
            self.edges
            + scale * self.edge_span
            + scale**2 * (self.edge_area + self.enclosed_area / STRIP_CELLS)
        )

    def most_bytes(self, scale: float) -> float:
        """Return an upper bound on the lookup size, allowing every edge to cross one extra grid line on each axis."""
        return BYTES_PER_ENTRY * (
            self.likely_entries(scale) + 3 * self.edges + scale * self.edge_span
        )


def build_zone_grid(
    zones: DataFrame,
    expected_points: int = 0,
    cells_per_degree: float | None = None,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> ZoneGrid:
    """Build a grid index of ``zones`` (``zcta``, ``geom``). A ZCTA may have multiple rows, and zones may overlap.

    Runs one small job to collect edge statistics, which determine the resolution and bound the lookup size. The
    other arguments only affect performance.
    """
    edges_df = _extract_edges(zones)
    stats = _compute_edge_stats(edges_df)

    def fits_entry_budget(scale: float) -> bool:
        budget = max(MIN_ENTRIES, ENTRIES_PER_EDGE * stats.edges)
        if stats.most_bytes(scale) <= max_broadcast_bytes:
            budget = max(budget, expected_points // POINTS_PER_ENTRY)
        return stats.likely_entries(scale) <= budget

    scale = cells_per_degree or next(
        filter(fits_entry_budget, RESOLUTIONS), RESOLUTIONS[-1]
    )
    pieces_df = _build_boundary_pieces(
        edges_df, scale, tasks=1 + int(stats.likely_entries(scale) // ENTRIES_PER_TASK)
    )
    return ZoneGrid(
        _build_interior_masks(pieces_df),
        _build_border_lookup(pieces_df),
        scale,
        stats.most_bytes(scale) <= max_broadcast_bytes,
    )


def assign_zones(
    points_df: DataFrame,
    grid: ZoneGrid,
    lon: str = "open_data_lon",
    lat: str = "open_data_lat",
    output: str = "zcta",
) -> DataFrame:
    """Add the ZCTA of the zone that covers each point, or null if there is none.

    Geometry is planar. Points on edges and vertices count as covered, including those of holes. Where zones touch
    or overlap, the smallest ZCTA is used.
    """
    zone_sql = f"if(_pieces is null, _interior_zone, least(_interior_zone, get({_COVERING_PIECES}, 0).zcta))"
    zoned_df = _join_grid_cells(points_df, grid, lon, lat, "won_cells").select(
        *points_df.columns, F.expr(zone_sql).alias(output)
    )
    return with_pushdown_barrier(zoned_df, output)


def covering_zones(
    points_df: DataFrame, grid: ZoneGrid, lon: str, lat: str, output: str
) -> DataFrame:
    """Return one row per point and covering zone, unlike ``assign_zones``, which keeps only the smallest ZCTA."""
    zones = F.expr(
        f"array_append(coalesce({_COVERING_PIECES}.zcta, array()), _interior_zone)"
    )
    matches_df = _join_grid_cells(points_df, grid, lon, lat, "cells").select(
        *points_df.columns, F.explode(zones).alias(output)
    )
    return matches_df.filter(F.col(output).isNotNull()).distinct()


def _join_grid_cells(
    points_df: DataFrame, grid: ZoneGrid, lon: str, lat: str, interior_mask_col: str
) -> DataFrame:
    """Left join each point to the ``_interior_zone`` and the border ``_pieces`` of its cell."""
    column, row = (
        _cell_index(f"`{name}`", grid.cells_per_degree) for name in (lon, lat)
    )
    df = points_df.selectExpr(
        "*",
        f"`{lon}` as _x",
        f"`{lat}` as _y",
        f"{column} as _column",
        f"{row} as _row",
    )
    df = df.selectExpr(
        "*",
        f"{_strip('_row', '_column')} as _strip",
        f"{_cell_bit('_column')} as _cell_bit",
    )
    lookup_dfs = [
        grid.interiors.selectExpr(
            "strip as _key", f"{interior_mask_col} as _cells", "zcta as _interior_zone"
        ),
        grid.borders.selectExpr(
            "strip as _key", "cells as _cells", "pieces as _pieces"
        ),
    ]
    join_condition = "_strip = _key and (_cell_bit & _cells) != 0"
    if grid.fits_broadcast:
        lookup_dfs = [F.broadcast(lookup_df) for lookup_df in lookup_dfs]
    else:
        # Salt by partition ID: unlike a row hash, it also spreads duplicate rows, and it needs no other column.
        df = df.withColumn("_salt", F.spark_partition_id() % SHUFFLE_SALTS)
        salts_sql = f"explode(sequence(0, {SHUFFLE_SALTS - 1})) as _copy"
        lookup_dfs = [
            lookup_df.selectExpr("*", salts_sql).hint("merge")
            for lookup_df in lookup_dfs
        ]
        join_condition += " and _salt = _copy"
    for lookup_df in lookup_dfs:
        df = df.join(lookup_df, F.expr(join_condition), "left").drop(
            "_key", "_cells", "_copy"
        )
    return df


def _clamp_coordinate(coordinate: str) -> str:
    """Clamp to [-360, 360], mapping outliers to the outermost cells. The grid only needs to preserve ordering."""
    return f"if(abs({coordinate}) > 360, signum({coordinate}) * 360, {coordinate})"


def _cell_index(coordinate: str, scale: float) -> str:
    return f"cast(floor({_clamp_coordinate(coordinate)} * {scale}D) as int)"


def _strip(row: str, column: str) -> str:
    return f"shiftleft(cast({row} as bigint), 24) + shiftright({column}, {STRIP_BITS})"


def _cell_bit(column: str) -> str:
    return f"shiftleft(1, {column} & {STRIP_CELLS - 1})"


def _extract_edges(zones_df: DataFrame) -> DataFrame:
    """Return one row per edge, oriented north so that zones sharing a border get identical floating-point results.

    Invalid vertices are skipped and open rings are closed.
    """
    rings_df = (
        zones_df.selectExpr("zcta", "explode(geom) as rings")
        .withColumn("polygon", F.monotonically_increasing_id())
        .selectExpr("zcta", "polygon", "posexplode(rings) as (ring_no, ring)")
        .selectExpr(
            "zcta",
            "polygon",
            "ring_no",
            "filter(ring, vertex -> abs(get(vertex, 0) + get(vertex, 1)) < double('inf')) as ring",
        )
    )
    rotated_ring_sql = "concat(slice(ring, 2, size(ring)), slice(ring, 1, 1))"
    return (
        rings_df.selectExpr(
            "*", "get(ring, 0)[0] as ring_x", f"{rotated_ring_sql} as next"
        )
        .selectExpr("* except (ring, next)", "inline(arrays_zip(ring, next)) as (a, b)")
        .selectExpr(
            "* except (a, b)",
            "if(a[1] <= b[1], a[0], b[0]) as x1",
            "least(a[1], b[1]) as y1",
            "if(a[1] <= b[1], b[0], a[0]) as x2",
            "greatest(a[1], b[1]) as y2",
        )
    )


def _compute_edge_stats(edges_df: DataFrame) -> _EdgeStats:
    clamped_df = edges_df.selectExpr(
        *(
            f"{_clamp_coordinate(name)} as {name}"
            for name in ("x1", "y1", "x2", "y2", "ring_x")
        )
    )
    # Area bound: every point in a ring lies between one of its edges and the meridian through its first vertex.
    totals = clamped_df.selectExpr(
        "count(*)",
        "sum(abs(x2 - x1) + y2 - y1)",
        "sum(abs(x2 - x1) * (y2 - y1))",
        "sum(greatest(abs(x1 - ring_x), abs(x2 - ring_x)) * (y2 - y1))",
    ).first()
    return _EdgeStats(*(value or 0 for value in totals))


def _build_boundary_pieces(edges_df: DataFrame, scale: float, tasks: int) -> DataFrame:
    """Return one row per polygon and boundary cell, with the local ``rings`` and the ``depth`` from all other rings.

    Each ring holds its ``edges`` in the cell and the ``parity`` of its remaining edges.
    A ray cast east from a point has the same crossing parity over the edges east of its cell as a ray along the top
    of the grid row, plus one crossing for each local edge that ends east of the cell at an ``exit_y`` between the
    two rays. All steps share a single shuffle by grid row.
    """
    endpoint_cols = {"column1": "x1", "column2": "x2", "row1": "y1", "row2": "y2"}
    exit_y_sql = "case when row1 = row and column1 > column then y1 when row2 = row and column2 > column then y2 end"
    ring_window = "partition by row, zcta, polygon, ring_no order by column desc rows unbounded preceding"
    polygon_window = "partition by row, zcta, polygon order by column desc"
    return (
        edges_df.selectExpr(
            "*",
            *(
                f"{_cell_index(coordinate, scale)} as {name}"
                for name, coordinate in endpoint_cols.items()
            ),
        )
        .selectExpr("*", "explode(sequence(row1, row2)) as row")
        .repartition(tasks, "row")
        .selectExpr("*", "explode(sequence(column1, column2)) as column")
        .groupBy("row", "zcta", "polygon", "ring_no", "column")
        .agg(
            F.expr(
                f"collect_list(struct(x1, y1, x2, y2, {exit_y_sql} as exit_y)) as edges"
            ),
            F.expr(
                "bit_xor(int(row < row2 and column = least(column1, column2))) as crossings"
            ),
        )
        .selectExpr(
            "*",
            "if(ring_no = 0, 1, -1) as sign",
            f"bit_xor(crossings) over ({ring_window}) as west_parity",
        )
        .selectExpr("*", "west_parity ^ crossings as parity")
        .groupBy("row", "zcta", "polygon", "column")
        .agg(
            F.expr("collect_list(struct(sign, parity, edges)) as rings"),
            F.expr("sum(sign * west_parity) as own_west_depth"),
            F.expr("sum(sign * (west_parity - parity)) as step"),
        )
        .selectExpr(
            "*",
            f"sum(step) over ({polygon_window} rows unbounded preceding) as west_depth",
            f"lead(column) over ({polygon_window}) as next_column",
        )
        .selectExpr("*", "int(west_depth - own_west_depth) as depth")
    )


def _build_border_lookup(pieces_df: DataFrame) -> DataFrame:
    """Return one row per boundary cell, with its pieces sorted by ZCTA."""
    return (
        pieces_df.groupBy("row", "column")
        .agg(F.expr("sort_array(collect_list(struct(zcta, depth, rings))) as pieces"))
        .selectExpr(
            f"{_strip('row', 'column')} as strip",
            f"{_cell_bit('column')} as cells",
            "pieces",
        )
    )


def _build_interior_masks(pieces_df: DataFrame) -> DataFrame:
    """Build bitmasks of each polygon's interior ``cells``. ``won_cells`` excludes those inside a smaller ZCTA."""
    spans_df = pieces_df.selectExpr(
        "row", "zcta", "west_depth", "next_column + 1 as west", "column - 1 as east"
    )
    mask_sql = f"shiftleft(2, least(east - start, {STRIP_CELLS - 1})) - shiftleft(1, greatest(west - start, 0))"
    preceding_zones_window = "partition by row, start order by zcta rows between unbounded preceding and 1 preceding"
    deduplicated_mask_sql = (
        f"cells & ~coalesce(bit_or(cells) over ({preceding_zones_window}), 0)"
    )
    return (
        spans_df.filter("west_depth = 1 and west <= east")
        .selectExpr(
            "*",
            f"explode(sequence(west & {-STRIP_CELLS}, east, {STRIP_CELLS})) as start",
        )
        .selectExpr("row", "start", "zcta", f"{mask_sql} as cells")
        .selectExpr(
            f"{_strip('row', 'start')} as strip",
            "zcta",
            "cells",
            f"{deduplicated_mask_sql} as won_cells",
        )
    )
