"""Near repeats: incidents that follow another case of the same category within a given radius and time window.

Comparing all nearby incidents would take time quadratic in their density, so they are aggregated at two levels:

* A *site* is a distinct point, day and category, with any number of cases.
* A *bucket* is the sites of one day and category in a grid cube whose points are all within the radius of each other.

The previous site in an incident's own cube bounds its lookback. The incident is then joined to the earlier sites around
its map tile, and the pairs are reduced to the minimum lag in the same task. The number of pairs grows with density, so
they are never shuffled or materialized. A *dense* bucket (``is_crowded``) is joined as a single row. If it could reduce
the lag, it is searched through successively smaller bounding boxes, until two cases are found or all boxes are pruned.
This avoids a pairwise join within dense buckets and keeps the shuffle size proportional to the number of sites.

``only_case`` represents a set of cases throughout: it is the case number if there is just one, and null for several.
"""

from collections.abc import Iterable
from math import degrees, sin, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blottermap.functions.sphere import (
    AXES,
    EARTH_RADIUS_M,
    to_cartesian,
    great_circle_m,
)
from blottermap.operators.relational import (
    counted_keys,
    join_around_hot_keys,
    drop_null_rows,
    union_all,
)
from blottermap.operators.staging import filter_valid_coordinates
from blottermap.storage.scratch import write_scratch_table

RADIUS_M = 200.0
MAX_DAYS = 14

# Each key starts with its highest-cardinality column, because Spark sorts much faster when that column has few ties.
SITE_KEY = ["open_data_lat", "open_data_lon", "day", "offense_category"]
BUCKET_KEY = ["cube", "day", "offense_category"]
TILE_KEY = ["tile", "period", "offense_category"]
INCIDENT_COLUMNS = [*SITE_KEY, "case_number", "days_since", "same_point"]

# A cube id packs three indices of this many bits, which is enough for any radius of at least MIN_RADIUS_M.
INDEX_BITS = 21
MIN_RADIUS_M = 12

# Tile side and period as multiples of radius_m and max_days. Larger tiles mean less replication but more comparisons.
TILE_RADII = 5
PERIOD_LENGTH_FACTOR = 3

# A bucket with more sites than this is dense. Each search level divides the side of a box by 2 ** LEVEL_BITS.
MAX_SPARSE_BUCKET_SITES = 8
LEVEL_BITS = 2

# A box that extends at most this far beyond the radius counts as in range, so the search terminates for any input.
TOLERANCE_M = 0.0005


def near_repeat_offenses(
    staged: DataFrame, radius_m: float = RADIUS_M, max_days: int = MAX_DAYS
) -> DataFrame:
    """Return each distinct incident with the days since its latest predecessor, and whether any shares its point."""
    if radius_m < MIN_RADIUS_M:
        raise ValueError(f"radius_m must be at least {MIN_RADIUS_M}")
    chord_m = 2 * EARTH_RADIUS_M * sin(radius_m / (2 * EARTH_RADIUS_M))
    geocoded = filter_valid_coordinates(staged).withColumn(
        "day", F.unix_date("occur_date")
    )
    offenses = drop_null_rows(
        geocoded, "day", "offense_category", "case_number"
    ).select(*SITE_KEY, "case_number")
    offenses = write_scratch_table(offenses, "incidents")
    sites = write_scratch_table(_aggregate_sites(offenses, chord_m, max_days), "sites")
    incidents = _distinct_incidents(offenses, sites)

    sparse_sites = sites.filter("not is_crowded").selectExpr(
        *SITE_KEY, "only_case", f"{radius_m}D as radius"
    )
    dense_sites = sites.filter("is_crowded").withColumns(
        to_cartesian("open_data_lat", "open_data_lon")
    )
    dense_buckets = write_scratch_table(
        _summarize_dense_buckets(dense_sites, radius_m), "crowded-patches"
    )
    results = _search_predecessors(
        incidents,
        union_all([sparse_sites, dense_buckets.select(*SITE_KEY, "radius", "cube")]),
        radius_m,
        max_days,
    )
    if not dense_buckets.isEmpty():
        results = write_scratch_table(results, "answered")
        pending = results.filter("near_crowd")
        max_lag = F.expr(f"max(coalesce(days_since, {max_days + 1})) as days_since")
        pairs = _join_candidate_pairs(
            pending.groupBy(SITE_KEY).agg(max_lag),
            dense_buckets,
            radius_m,
            max_days,
            "inner",
        )
        dense_lag = "array_min(filter(in_crowds, visit -> not visit.only_case <=> case_number).lag)"
        resolved = pending.join(
            _search_dense_buckets(pairs, dense_sites, chord_m), SITE_KEY, "left"
        )
        resolved = resolved.withColumn(
            "days_since", F.expr(f"least(days_since, {dense_lag})")
        )
        results = union_all([results.filter("not near_crowd"), resolved])
    return results.selectExpr(
        "case_number",
        "offense_category",
        "date_from_unix_date(day) as occur_date",
        "open_data_lat",
        "open_data_lon",
        "days_since",
        "same_point",
    )


def _aggregate_sites(offenses: DataFrame, chord_m: float, max_days: int) -> DataFrame:
    """Return each site with its ``row_count``, plus the count and ``point_case`` of recent sites at the same point.

    ``cube_visit`` is one site from the previous bucket in the same cube, if that is within ``max_days``.
    """
    cube_window = "partition by cube, offense_category order by day range between"
    lookback = f"""over (
        partition by open_data_lat, open_data_lon, cube, offense_category
        order by day range between {max_days} preceding and 1 preceding
    )"""
    return (
        offenses.groupBy(SITE_KEY)
        .agg(
            F.expr(f"{_merge_only_case('case_number')} as only_case"),
            F.count("*").alias("row_count"),
        )
        .withColumns(to_cartesian("open_data_lat", "open_data_lon"))
        .selectExpr(
            *SITE_KEY,
            "only_case",
            "row_count",
            f"{_pack_indices(_grid_index(axis, chord_m) for axis in AXES)} as cube",
        )
        .selectExpr(
            "*",
            f"last(struct(day, only_case)) over ({cube_window} unbounded preceding and 1 preceding) as cube_visit",
            f"count(*) over ({cube_window} current row and current row) > {MAX_SPARSE_BUCKET_SITES} as is_crowded",
        )
        .withColumn(
            "cube_visit",
            F.expr(f"if(day - cube_visit.day <= {max_days}, cube_visit, null)"),
        )
        .selectExpr(
            "*",
            f"count(*) {lookback} as point_visits",
            f"{_merge_only_case('only_case', lookback)} as point_case",
        )
    )


def _distinct_incidents(offenses: DataFrame, sites: DataFrame) -> DataFrame:
    """Deduplicate incidents. ``days_since`` is an upper bound at this stage, as it only considers ``cube_visit``."""
    # A single-case site is already one incident. Only the few multi-case sites need a join to recover their cases.
    single_case = sites.filter("only_case is not null")
    multi_case = sites.filter("only_case is null")
    columns = [
        *SITE_KEY,
        "case_number",
        "if(cube_visit.only_case <=> case_number, null, day - cube_visit.day) as days_since",
        "point_visits > 0 and not point_case <=> case_number as same_point",
    ]
    joined = join_around_hot_keys(
        offenses, multi_case, counted_keys(sites, SITE_KEY, "row_count"), "inner"
    )
    # Materialize the join, because the search reads the incidents twice and would otherwise recompute it.
    multi_case_incidents = write_scratch_table(
        joined.selectExpr(*columns).distinct(), "shared-cases"
    )
    return (
        single_case.withColumn("case_number", F.col("only_case"))
        .selectExpr(*columns)
        .union(multi_case_incidents)
    )


def _summarize_dense_buckets(dense_sites: DataFrame, radius_m: float) -> DataFrame:
    """Return each dense bucket's bounding box, a representative point, and a ``radius`` padded by the box diagonal."""
    diagonal = f"sqrt({_squared_length(f'max_{axis} - min_{axis}' for axis in AXES)})"
    diagonal_arc = f"{2 * EARTH_RADIUS_M}D * asin({diagonal} / {2 * EARTH_RADIUS_M}D)"
    return (
        dense_sites.groupBy(BUCKET_KEY)
        .agg(
            F.min(F.struct("open_data_lat", "open_data_lon")).alias("point"),
            *_bounding_box(),
        )
        .selectExpr(
            "*", "point.*", f"{radius_m + TOLERANCE_M}D + {diagonal_arc} as radius"
        )
        .drop("point")
    )


def _search_predecessors(
    incidents: DataFrame, earlier: DataFrame, radius_m: float, max_days: int
) -> DataFrame:
    """Tighten ``days_since`` using sparse sites of other cases. If ``near_crowd``, a dense bucket may lower it further.

    Rows of ``earlier`` with a non-null ``cube`` are dense buckets. Also grouping by tile avoids shuffling the pairs.
    """
    searched = (
        _join_candidate_pairs(
            incidents.filter("not days_since <=> 1"),
            earlier,
            radius_m,
            max_days,
            "left",
        )
        .groupBy("a.tile", "a.period", *(f"a.{name}" for name in INCIDENT_COLUMNS))
        .agg(
            F.expr(
                "min(if(b.cube is null and not b.only_case <=> a.case_number, a.day - b.day, null)) as site_lag"
            ),
            F.expr("min(if(b.cube is not null, a.day - b.day, null)) as crowd_lag"),
        )
        .withColumn("days_since", F.least("days_since", "site_lag"))
        .selectExpr(
            *INCIDENT_COLUMNS,
            "not least(days_since, crowd_lag) <=> days_since as near_crowd",
        )
    )
    return searched.union(
        incidents.filter("days_since = 1").selectExpr(*INCIDENT_COLUMNS, "false")
    )


def _join_candidate_pairs(
    later: DataFrame, earlier: DataFrame, radius_m: float, max_days: int, how: str
) -> DataFrame:
    """Join each later row ``a`` to the rows ``b`` whose ``radius`` covers it and that could lower ``days_since``."""
    tile_deg = degrees(TILE_RADII * radius_m / EARTH_RADIUS_M)
    period_days = PERIOD_LENGTH_FACTOR * max_days
    periods = f"sequence(floor((day + 1) / {period_days}), floor((day + {max_days}) / {period_days}))"
    a = _with_tile(later, tile_deg).selectExpr(
        "*", f"floor(day / {period_days}) as period"
    )
    b = _explode_overlapping_tiles(earlier, tile_deg).selectExpr(
        "*", f"explode({periods}) as period"
    )
    cheap_predicates = [
        *(f"a.{name} = b.{name}" for name in TILE_KEY),
        f"b.day < a.day and a.day - b.day < coalesce(a.days_since, {max_days + 1})",
        f"radians(abs(a.open_data_lat - b.open_data_lat)) * {EARTH_RADIUS_M}D <= b.radius",
    ]
    distance = great_circle_m(
        *(
            F.col(f"{alias}.open_data_{coord}")
            for alias in "ab"
            for coord in ("lat", "lon")
        )
    )
    join_condition = F.expr(" and ".join(cheap_predicates)) & (
        distance <= F.col("b.radius")
    )
    return a.alias("a").join(b.alias("b").hint("merge"), join_condition, how)


def _with_tile(points: DataFrame, tile_deg: float) -> DataFrame:
    """Add the ``tile`` id. Latitude bands, ``tile_deg`` degrees wide, are each split into roughly square tiles."""
    banded = points.selectExpr("*", f"floor(open_data_lat / {tile_deg}D) as band")
    return banded.selectExpr(
        *points.columns,
        _tile_id(_tile_index_in_band("open_data_lon", tile_deg), tile_deg),
    )


def _explode_overlapping_tiles(points: DataFrame, tile_deg: float) -> DataFrame:
    """Replicate each point for every ``tile`` that its ``radius`` may overlap: about two on average."""
    angle = f"(radius + {TOLERANCE_M}D) / {EARTH_RADIUS_M}D"
    covers_pole = f"abs(open_data_lat) + degrees({angle}) >= 90"
    lon_delta = f"if({covers_pole}, 180, degrees(asin(least(sin({angle}) / cos(radians(open_data_lat)), 1))))"
    south, north = (
        f"floor((open_data_lat {sign} degrees({angle})) / {tile_deg}D)" for sign in "-+"
    )
    west, east = (
        _tile_index_in_band(f"open_data_lon {sign} {lon_delta}", tile_deg)
        for sign in "-+"
    )
    return (
        points.selectExpr("*", f"explode(sequence({south}, {north})) as band")
        .selectExpr("*", f"{west} as west", f"{east} as east")
        .selectExpr(
            "*",
            f"explode(sequence(west, least(east, west + {_tiles_in_band(tile_deg)} - 1))) as place",
        )
        .selectExpr(*points.columns, _tile_id("place", tile_deg))
    )


def _tiles_in_band(tile_deg: float) -> str:
    return f"greatest(floor(360 * cos(radians((band + 0.5D) * {tile_deg}D)) / {tile_deg}D), 1)"


def _tile_index_in_band(lon: str, tile_deg: float) -> str:
    return f"floor(({lon}) / 360 * {_tiles_in_band(tile_deg)})"


def _tile_id(tile_index: str, tile_deg: float) -> str:
    """Build SQL for the tile id. The index wraps around within its band to handle the antimeridian."""
    return (
        f"shiftleft(band, 32) + pmod({tile_index}, {_tiles_in_band(tile_deg)}) as tile"
    )


def _search_dense_buckets(
    pairs: DataFrame, sites: DataFrame, chord_m: float
) -> DataFrame:
    """For each site, return the lags at which a paired dense bucket has sites in range, with their ``only_case``."""
    search_key = [*SITE_KEY, *AXES, "lag"]
    min_dist_sq = _squared_length(
        f"greatest(min_{axis} - {axis}, {axis} - max_{axis}, 0)" for axis in AXES
    )
    bbox_columns = [f"{bound}_{axis}" for axis in AXES for bound in ("min", "max")]
    frontier = (
        pairs.selectExpr(
            *(f"a.{name}" for name in SITE_KEY),
            "a.day - b.day as lag",
            "cube",
            *bbox_columns,
        )
        .withColumns(to_cartesian("open_data_lat", "open_data_lon"))
        .filter(f"{min_dist_sq} <= {chord_m**2}D")
        .selectExpr(
            *search_key, f"{_box_id('cube', 'day - lag', 0, chord_m)} as parent"
        )
    )
    frontier = write_scratch_table(frontier, "open-boxes")
    bucket_keys = frontier.select(*(f"parent.{name}" for name in BUCKET_KEY)).distinct()
    dense_sites = write_scratch_table(
        join_around_hot_keys(sites, bucket_keys, BUCKET_KEY, "left_semi"), "crowds"
    )

    max_dist_sq = _squared_length(
        f"greatest(max_{axis} - {axis}, {axis} - min_{axis})" for axis in AXES
    )
    is_in_range = f"{max_dist_sq} <= {(chord_m + TOLERANCE_M) ** 2}D"
    # Prune a box if its only case, or two distinct cases, have already been matched at the same lag.
    may_add_case = (
        "not any_reached or not coalesce(only_case = coalesce(box.only_case, ''), true)"
    )
    matches = []
    while not matches or not frontier.isEmpty():
        tested = (
            join_around_hot_keys(
                frontier,
                _aggregate_boxes(dense_sites, len(matches) + 1, chord_m),
                ["parent"],
                "inner",
            )
            .selectExpr(*search_key, "inline(boxes)")
            .filter(f"{min_dist_sq} <= {chord_m**2}D")
            .selectExpr(*search_key, "id", "only_case", f"{is_in_range} as is_reached")
            .groupBy(search_key)
            .agg(
                F.bool_or("is_reached").alias("any_reached"),
                F.expr(
                    f"{_merge_only_case('only_case', 'filter (where is_reached)')} as only_case"
                ),
                F.expr(
                    "collect_list(if(is_reached, null, struct(id, only_case))) as undecided"
                ),
            )
        )
        boxes_to_expand = F.expr(f"filter(undecided, box -> {may_add_case}).id")
        tested = write_scratch_table(
            tested.withColumn("undecided", boxes_to_expand), "tested-boxes"
        )
        matches.append(tested.filter("any_reached"))
        frontier = tested.selectExpr(*search_key, "explode(undecided) as parent")
    return (
        union_all(matches)
        .groupBy(SITE_KEY)
        .agg(F.expr("collect_list(struct(lag, only_case)) as in_crowds"))
    )


def _aggregate_boxes(sites: DataFrame, level: int, chord_m: float) -> DataFrame:
    """Return the non-empty boxes at ``level``, grouped by their ``parent`` box."""
    parent_id, box_id = (
        F.expr(_box_id("cube", "day", depth, chord_m)) for depth in (level - 1, level)
    )
    boxes = sites.groupBy(parent_id.alias("parent"), box_id.alias("id"))
    boxes = boxes.agg(
        F.expr(f"{_merge_only_case('only_case')} as only_case"), *_bounding_box()
    )
    return boxes.groupBy("parent").agg(
        F.collect_list(F.struct(*boxes.drop("parent").columns)).alias("boxes")
    )


def _box_id(cube: str, day: str, level: int, chord_m: float) -> str:
    """Build SQL for a site's box id: its bucket key and its sub-cube at ``level``. Level 0 is the whole cube."""
    divisions = 2 ** (LEVEL_BITS * level)
    subcube = _pack_indices(
        f"pmod({_grid_index(axis, chord_m, 1 / divisions)}, {divisions})"
        for axis in AXES
    )
    return f"named_struct('part', {subcube}, 'cube', {cube}, 'day', {day}, 'offense_category', offense_category)"


def _bounding_box() -> list[Column]:
    return [
        F.expr(f"{bound}({axis}) as {bound}_{axis}")
        for axis in AXES
        for bound in ("min", "max")
    ]


def _latest_predecessors(sites: DataFrame) -> DataFrame:
    """Return each site with the lag and case of its latest predecessor, and the minimum lag of any other case."""
    other_cases = "filter(reached, visit -> not coalesce(visit.only_case = latest.only_case, false))"
    return sites.withColumn("latest", F.array_min("reached")).selectExpr(
        *SITE_KEY,
        "only_case",
        "point_visits",
        "point_case",
        "latest.only_case as latest_case",
        "latest.lag as latest_lag",
        f"array_min({other_cases}.lag) as other_lag",
    )


def _merge_only_case(only_case: str, clause: str = "") -> str:
    """Build a SQL aggregate that merges ``only_case`` values. No case number is empty, so '' can mean "several"."""
    low, high = (
        f"{agg_func}(coalesce({only_case}, '')) {clause}" for agg_func in ("min", "max")
    )
    return f"if({low} = {high} and {low} != '', {low}, null)"


def _grid_index(position: str, chord_m: float, scale: float = 1) -> str:
    """Build SQL for a position's grid index, with cells ``scale`` cubes wide. A cube's diagonal is ``chord_m``."""
    return f"floor(({position}) / {scale * (chord_m / sqrt(3))}D)"


def _pack_indices(indices: Iterable[str]) -> str:
    return " + ".join(
        f"shiftleft({index}, {INDEX_BITS * position})"
        for position, index in enumerate(indices)
    )


def _squared_length(components: Iterable[str]) -> str:
    return " + ".join(f"({component}) * ({component})" for component in components)
