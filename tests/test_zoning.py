import random
from collections import Counter
from itertools import product

import pytest

from blottermap.operators.staging import stage_offenses
from blottermap.operators.zoning import assign_zones, build_zone_grid, covering_zones
from blottermap.sources.tables import ParquetTableSource
from tests.builders import (
    collect_multiset,
    make_df,
    get_physical_plan,
    collect_rows,
    square,
    table,
)

POINT_SCHEMA = "open_data_lon double, open_data_lat double"


def locate_point_in_ring(ring, x, y):
    """Classify a point as "in", "on" or "out" of a ring using ray casting.

    The arithmetic is exact for the coordinates in this file, which are small multiples of a power of two.
    """
    inside = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
        cross_product = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        if (
            cross_product == 0
            and min(x1, x2) <= x <= max(x1, x2)
            and min(y1, y2) <= y <= max(y1, y2)
        ):
            return "on"
        inside ^= (y1 > y) != (y2 > y) and (cross_product > 0) == (y2 > y1)
    return "in" if inside else "out"


def find_covering_zones(zones, x, y):
    return {
        zcta
        for zcta, polygons in zones
        for exterior, *holes in polygons
        if locate_point_in_ring(exterior, x, y) != "out"
        and all(locate_point_in_ring(hole, x, y) != "in" for hole in holes)
    }


def make_edge_case_zones():
    rng = random.Random(3)

    def make_random_ring(num_vertices):
        return [
            [rng.randint(-16, 16) / 2, rng.randint(-16, 16) / 2]
            for _ in range(num_vertices)
        ]

    polygon_with_holes = [
        square(-8, -8, 8),
        *(square(-7.5 + x, -7.5 + y, 0.5) for x, y in product(range(7), repeat=2)),
    ]
    return [
        ("00010", [[square(0, 0, 4), square(1, 1, 2)[::-1]]]),
        ("00020", [[square(1, 1, 2)]]),
        ("00005", [[square(4, 0, 2)[::-1]], [square(-3, 5)]]),
        ("00030", [[[[0, 4], [4, 4], [0, 8], [0, 4]]]]),
        ("00030", [[[[0, 4], [4, 4], [0, 8], [0, 4]]]]),
        ("00040", [polygon_with_holes]),
        ("00045", [[square(2, -7, 5), square(3, -6, 2), square(4, -5, 4)]]),
        *(
            (f"0005{number}", [[make_random_ring(7), make_random_ring(3)]])
            for number in range(3)
        ),
    ]


@pytest.fixture(scope="module")
def covered():
    zones = make_edge_case_zones()
    return {
        (x / 4, y / 4): find_covering_zones(zones, x / 4, y / 4)
        for x, y in product(range(-34, 35), repeat=2)
    }


def geometry(spark, zones):
    return table(
        spark,
        "zcta_geometry",
        [{"zcta": zcta, "geom": polygons} for zcta, polygons in zones],
    )


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"cells_per_degree": 1 / 64},
        {"cells_per_degree": 0.5},
        {"cells_per_degree": 2.0},
        {"cells_per_degree": 7.3},
        {"max_broadcast_bytes": 0},
    ],
    ids=str,
)
def test_assign_zones_matches_brute_force_across_resolutions_and_join_strategies(
    spark, covered, options
):
    grid = build_zone_grid(geometry(spark, make_edge_case_zones()), **options)
    zoned_df = assign_zones(make_df(spark, POINT_SCHEMA, 2 * list(covered)), grid)
    assert collect_multiset(zoned_df) == {
        (*point, min(zctas, default=None)): 2 for point, zctas in covered.items()
    }
    assert ("Broadcast" in get_physical_plan(zoned_df)) == (
        "max_broadcast_bytes" not in options
    )


@pytest.mark.parametrize("cells_per_degree", [0.25, 2.0, 9.0])
def test_points_in_overlapping_holes_are_not_covered(spark, cells_per_degree):
    holes = [square(1 + 2 * x, 1 + 2 * y) for x, y in product(range(10), repeat=2)]
    holes[30], holes[65], holes[99] = (
        square(1.25, 1.25),
        holes[1][::-1],
        square(0.5, 4.5, 4),
    )
    zones = [("00001", [[square(0, 0, 21), *holes]])]
    points = [(x / 4, y / 4) for x, y in product(range(-1, 22), range(-1, 38))]
    grid = build_zone_grid(geometry(spark, zones), cells_per_degree=cells_per_degree)
    expected = {
        (*point, min(find_covering_zones(zones, *point), default=None))
        for point in points
    }
    assert (
        set(collect_rows(assign_zones(make_df(spark, POINT_SCHEMA, points), grid)))
        == expected
    )


def test_covering_zones_returns_all_matches(spark, covered):
    grid = build_zone_grid(
        geometry(spark, make_edge_case_zones()), cells_per_degree=4.0
    )
    matches_df = covering_zones(
        make_df(spark, POINT_SCHEMA, covered),
        grid,
        "open_data_lon",
        "open_data_lat",
        "zcta",
    )
    assert collect_multiset(matches_df) == Counter(
        (*point, zcta) for point, zctas in covered.items() for zcta in zctas
    )


def test_assign_zones_tolerates_invalid_points_and_malformed_rings(spark):
    malformed_ring = [[0, 0], None, [1, 0], [7], [1, 1], [None, 3], [0, 1]]
    zones = [
        ("00001", [[malformed_ring]]),
        ("00002", [[[]], [], None]),
        ("00003", []),
        ("00004", [[square(-170, -80, 160)]]),
    ]
    invalid_points = [
        (None, 0.5),
        (0.5, None),
        (1e300, 0.5),
        (-1e300, -1e300),
        (float("inf"), 0.5),
        (0.5, 360.5),
    ]
    expected = {
        (0.5, 0.5): "00001",
        (-0.0, -0.0): "00001",
        (-100.0, 0.0): "00004",
    } | dict.fromkeys(invalid_points)
    zoned_df = assign_zones(
        make_df(spark, POINT_SCHEMA, expected), build_zone_grid(geometry(spark, zones))
    )
    assert {(x, y): zcta for x, y, zcta in collect_rows(zoned_df)} == expected


def test_grid_stays_bounded_with_out_of_range_vertices(spark):
    zones = [("00001", [[[[0, 0], [1e300, 0], [1e300, 1], [0, 1], [0, 0]]]])]
    points_df = make_df(spark, POINT_SCHEMA, [(0.5, 0.5), (1e6, 0.5), (0.5, 1.5)])
    assert collect_rows(
        assign_zones(points_df, build_zone_grid(geometry(spark, zones))), "zcta"
    ) == [("00001",), ("00001",), (None,)]


def test_assign_zones_preserves_points_when_geometry_is_empty(spark):
    zoned_df = assign_zones(
        make_df(spark, POINT_SCHEMA, [(0.5, 0.5)]), build_zone_grid(geometry(spark, []))
    )
    assert collect_rows(zoned_df) == [(0.5, 0.5, None)]


def test_broadcast_join_avoids_shuffles_and_python_udfs(spark, small_dir):
    tables = ParquetTableSource(spark, small_dir)
    grid = build_zone_grid(tables.read("zcta_geometry")).materialized()
    zoned_df = assign_zones(stage_offenses(tables.read("offenses")), grid).select(
        "zcta"
    )
    plan = get_physical_plan(zoned_df)
    assert plan.count("Exchange") == plan.count("BroadcastExchange") == 2
    assert "Python" not in plan
    assert "ReadSchema: struct<open_data_lat:string,open_data_lon:string>" in plan


def test_shuffle_join_reads_only_coordinate_columns(spark, small_dir):
    tables = ParquetTableSource(spark, small_dir)
    grid = build_zone_grid(tables.read("zcta_geometry"), max_broadcast_bytes=0)
    plan = get_physical_plan(
        assign_zones(stage_offenses(tables.read("offenses")), grid).select("zcta")
    )
    assert "ReadSchema: struct<open_data_lat:string,open_data_lon:string>" in plan


def test_grid_resolution_scales_with_point_count_within_broadcast_limit(
    spark, small_dir
):
    zones_df = ParquetTableSource(spark, small_dir).read("zcta_geometry")
    coarse_grid, fine_grid = (
        build_zone_grid(zones_df, expected_points=num_points)
        for num_points in (0, 10**12)
    )
    assert (
        fine_grid.cells_per_degree > coarse_grid.cells_per_degree
        and fine_grid.fits_broadcast
    )
