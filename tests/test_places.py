import random
from collections import Counter
from datetime import date, timedelta
from itertools import product
from math import asin, cos, radians, sin, sqrt

import numpy as np
import pytest

from blottermap.functions.sphere import EARTH_RADIUS_M
from blottermap.operators.density import hotspot_clusters
from blottermap.operators.near_repeats import near_repeat_offenses
from blottermap.operators.neighbors import rate_autocorrelation, smooth_zone_rates
from blottermap.operators.proximity import nearest_zones
from blottermap.operators.relational import counted_keys
from blottermap.queries.analysis import places
from blottermap.storage.scratch import write_scratch_table
from tests.builders import collect_multiset, make_df, get_physical_plan, collect_rows

INCIDENT_SCHEMA = "case_number string, offense_category string, occur_date date, open_data_lat double, open_data_lon double"


def haversine_metres(a, b):
    sin_half_dlat = sin(radians(b[0] - a[0]) / 2)
    sin_half_dlon = sin(radians(b[1] - a[1]) / 2)
    return (
        2
        * EARTH_RADIUS_M
        * asin(
            sqrt(
                sin_half_dlat**2
                + cos(radians(a[0])) * cos(radians(b[0])) * sin_half_dlon**2
            )
        )
    )


@pytest.mark.parametrize(("k", "far_labels"), [(1, 60), (1, 0), (4, 60), (4, 0)])
def test_nearest_zones_match_brute_force_worldwide(spark, k, far_labels):
    rng = random.Random(k)

    def make_random_points(num_global, num_local):
        global_points = [
            (rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(num_global)
        ]
        return global_points + [
            (rng.gauss(44, 0.05), rng.gauss(-120, 0.05)) for _ in range(num_local)
        ]

    tie_and_antimeridian_points = (
        [(0.0, 1.0), (0.0, -1.0), (10.0, -179.9)] if far_labels else []
    )
    zone_points = tie_and_antimeridian_points + make_random_points(far_labels, 60)
    zone_points = {f"{code:05d}": point for code, point in enumerate(zone_points)}
    points = [
        (0.0, 0.0),
        (10.0, 180.0),
        (90.0, 0.0),
        (-90.0, -180.0),
        (-44.0, 60.0),
        *make_random_points(6000, 600),
    ]
    result_df = nearest_zones(
        make_df(spark, "lat double, lon double", points),
        make_df(
            spark,
            "zcta string, intpt_lat double, intpt_lon double",
            [(code, *point) for code, point in zone_points.items()],
        ),
        "lat",
        "lon",
        k,
    )
    expected = {
        point: sorted(
            zone_points, key=lambda code: haversine_metres(point, zone_points[code])
        )[:k]
        for point in points
    }
    assert {
        (lat, lon): codes
        for lat, lon, codes in collect_rows(result_df, "lat", "lon", "nearest.zcta")
    } == expected


def test_near_repeats_match_brute_force(spark):
    rng = random.Random(11)

    def make_cluster(count, lat, lon, lat_spread, lon_spread, num_days, num_cases):
        """Generate incidents that share cases and locations, so often all of an incident's predecessors share its case."""
        points = [
            (
                lat + rng.uniform(0, lat_spread),
                (lon + rng.uniform(0, lon_spread) + 180) % 360 - 180,
            )
            for _ in range(count // 3)
        ]
        dates = [
            date(2023, 1, 1) + timedelta(days=rng.randrange(num_days))
            for _ in range(count)
        ]
        return [
            (
                f"c{rng.randrange(num_cases)}",
                rng.choice("AB"),
                occur_date,
                *rng.choice(points),
            )
            for occur_date in dates
        ]

    incidents = {
        *make_cluster(500, 44.0, -120.0, 0.006, 0.008, num_days=12, num_cases=300),
        *make_cluster(400, 45.0, -121.0, 0.02, 0.03, num_days=90, num_cases=3),
        *make_cluster(150, -30.0, 20.0, 0.001, 0.001, num_days=200, num_cases=2),
        *make_cluster(150, 0.0, 179.997, 0.006, 0.006, num_days=60, num_cases=5),
        *make_cluster(150, 89.997, 0.0, 0.003, 360.0, num_days=60, num_cases=5),
        *make_cluster(500, 10.0, 10.0, 0.0005, 0.0005, num_days=3, num_cases=2),
        *make_cluster(300, 10.0, 10.0019, 0.0005, 0.0005, num_days=2, num_cases=1),
    }
    expected = []
    for case, category, occur_date, *point in incidents:
        predecessors = [
            ((occur_date - other[2]).days, list(other[3:]) == point)
            for other in incidents
            if other[0] != case
            and other[1] == category
            and 1 <= (occur_date - other[2]).days <= 14
            if haversine_metres(point, other[3:]) <= 200
        ]
        days_since = min((lag for lag, _ in predecessors), default=None)
        expected.append(
            (
                case,
                category,
                occur_date,
                *point,
                days_since,
                any(same_point for _, same_point in predecessors),
            )
        )
    invalid_rows = [
        (None, "A", date(2023, 1, 1), 44.0, -120.0),
        ("c", "A", date(2023, 1, 1), 91.0, 0.0),
    ]
    offenses_df = make_df(
        spark, INCIDENT_SCHEMA, [*incidents, *incidents, *invalid_rows]
    )
    assert collect_multiset(near_repeat_offenses(offenses_df)) == Counter(expected)


def test_near_repeats_between_two_dense_cells(spark):
    rng = np.random.default_rng(1)
    earlier_points, later_points = (
        rng.uniform(0, 0.0009, (20_000, 2)) + (0, lon_offset)
        for lon_offset in (0, 0.0022)
    )
    incidents = [
        (f"{day}-{i}", "A", date(2023, 1, day), *point)
        for day, points in ((1, earlier_points), (2, later_points))
        for i, point in enumerate(points.tolist())
    ]
    actual = dict(
        collect_rows(
            near_repeat_offenses(make_df(spark, INCIDENT_SCHEMA, incidents)),
            "case_number",
            "days_since",
        )
    )
    # The points are close together and near the equator, so planar distances are accurate to a micrometre.
    edge_points = earlier_points[earlier_points[:, 1] > 0.0008]
    distances = [
        EARTH_RADIUS_M * radians(np.hypot(*(edge_points - point).T).min())
        for point in later_points
    ]
    expected = {
        f"2-{i}": 1 if dist < 200 else None
        for i, dist in enumerate(distances)
        if abs(dist - 200) > 0.001
    }
    assert len(actual) == len(incidents) and set(expected.values()) == {1, None}
    assert {case: actual[case] for case in expected} == expected


def test_near_repeats_skip_all_predecessors_from_same_case(spark):
    incidents = [
        (case, "A", date(2023, 1, day), 44.0, -120.0)
        for day, case in enumerate("abbbb", start=1)
    ]
    result_df = near_repeat_offenses(
        make_df(spark, INCIDENT_SCHEMA, incidents)
    ).orderBy("occur_date")
    assert collect_rows(result_df, "days_since", "same_point") == [
        (None, False),
        (1, True),
        (2, True),
        (3, True),
        (4, True),
    ]


def test_near_repeats_handle_dense_cell_without_later_incidents(spark):
    incidents = [
        (f"c{n}", "A", date(2023, 1, 1), 44 + n / 1e7, -120.0) for n in range(40)
    ]
    result_df = near_repeat_offenses(make_df(spark, INCIDENT_SCHEMA, incidents))
    assert collect_multiset(result_df) == Counter(
        (*incident, None, False) for incident in incidents
    )


def test_near_repeats_do_not_materialize_or_shuffle_candidate_pairs(spark, monkeypatch):
    def measure_scratch_size(side_degrees):
        rng, sizes = random.Random(5), []

        def write_and_record_size(df, purpose):
            scratch_df = write_scratch_table(df, purpose)
            sizes.append(
                scratch_df.selectExpr("sum(length(to_json(struct(*))))").first()[0] or 0
            )
            return scratch_df

        monkeypatch.setattr(
            "blottermap.operators.near_repeats.write_scratch_table",
            write_and_record_size,
        )
        points = [
            (44 + rng.uniform(0, side_degrees), -120 + rng.uniform(0, side_degrees))
            for _ in range(1500)
        ]
        incidents = [
            (f"c{n}", "A", date(2023, 1, 1 + n % 30), *point)
            for n, point in enumerate(points)
        ]
        plan = get_physical_plan(
            near_repeat_offenses(make_df(spark, INCIDENT_SCHEMA, incidents))
        )
        assert "Exchange" not in plan.partition("SortMergeJoin")[0]
        return sum(sizes)

    assert measure_scratch_size(side_degrees=0.01) < 1.25 * measure_scratch_size(
        side_degrees=1
    )


def test_near_repeats_join_back_to_input_once(spark, sampled_plans, written_plans):
    case_days = [("a", 1), ("b", 1), ("a", 2), ("c", 2), ("c", 2), ("c", 5), (None, 4)]
    incidents = [
        (case, "A", date(2023, 1, day), 44.0, -120.0) for case, day in case_days
    ]
    result_df = near_repeat_offenses(make_df(spark, INCIDENT_SCHEMA, incidents))
    assert (
        sum(
            plan.count(", Inner")
            for plan in [*written_plans, get_physical_plan(result_df)]
        )
        == 1
        and not sampled_plans
    )
    expected = [("a", None), ("b", None), ("a", 1), ("c", 1), ("c", 3)]
    assert collect_multiset(result_df, "case_number", "days_since") == Counter(expected)


def test_near_repeats_bypass_shuffle_for_hot_keys(spark, monkeypatch):
    profiles = []

    def record_key_profile(groups, keys, count):
        profiles.append(counted_keys(groups, keys, count, hot_key_rows=10))
        return profiles[-1]

    monkeypatch.setattr(
        "blottermap.operators.near_repeats.counted_keys", record_key_profile
    )
    case_days = (
        [("a", 1)] * 10
        + [("a", 3), ("b", 3)] * 5
        + [("a", 4), ("b", 4)]
        + [(None, 2)] * 10
    )
    incidents = [
        (case, "A", date(2023, 1, day), 0.0, -120.0) for case, day in case_days
    ]
    result_df = near_repeat_offenses(make_df(spark, INCIDENT_SCHEMA, incidents))
    expected = [("a", None), ("a", None), ("b", 2), ("a", 1), ("b", 1)]
    assert collect_multiset(result_df, "case_number", "days_since") == Counter(expected)
    assert [len(profile.hot_hashes) for profile in profiles] == [2]


def reference_hotspot_clusters(totals):
    """Compute the expected ``hotspot_clusters`` rows from per-cell totals."""
    mean = sum(totals.values()) / len(totals)
    unvisited = {cell for cell, total in totals.items() if total > mean}
    rows = []
    while unvisited:
        members = [unvisited.pop()]
        for x, y in members:
            neighbors = unvisited & set(product((x - 1, x, x + 1), (y - 1, y, y + 1)))
            unvisited -= neighbors
            members += neighbors
        cluster_stats = (
            *min(members),
            len(members),
            sum(totals[cell] for cell in members),
        )
        rows += [(*cell, totals[cell], *cluster_stats) for cell in members]
    return Counter(rows)


def test_hotspots_merge_long_chains_across_tiles(spark):
    rng = random.Random(2)
    zigzag = [(x, y) for y in (-2, 0, 2, 4) for x in range(-4200, 300)] + [
        (299, -1),
        (-4200, 1),
        (300, 3),
    ]
    diagonal = [(1000 + step, 300 - step) for step in range(600)]
    random_cells = [
        (x, y)
        for x, y in product(range(4070, 4120), range(230, 280))
        if rng.random() < 0.4
    ]
    corners = [(-92160, -46080), (92160, 46080)]
    totals = dict.fromkeys(zigzag + diagonal + random_cells + corners, 9) | {
        (x, -500): 0 for x in range(50)
    }
    rows = [(x / 512, y / 512, total) for (x, y), total in totals.items()] + [
        (500.0, 0.0, 9),
        (None, 0.0, 9),
    ]
    offenses_df = make_df(
        spark, "open_data_lon double, open_data_lat double, offense_count int", rows
    )
    assert collect_multiset(
        hotspot_clusters(offenses_df)
    ) == reference_hotspot_clusters(totals)


def test_hotspots_match_reference_on_input_dataset(spark, data_dir, sql):
    cells_sql = """
        SELECT floor(512 * open_data_lon)::INT AS x, floor(512 * open_data_lat)::INT AS y, sum(amount)::BIGINT AS total
        FROM parsed_offenses WHERE abs(open_data_lat) <= 90 AND abs(open_data_lon) <= 180 GROUP BY ALL
    """
    totals = {
        (cell["x"], cell["y"]): cell["total"]
        for cell in sql.query(cells_sql, uses=["parsed_offenses"]).to_pylist()
    }
    assert collect_multiset(
        places.hotspot_clusters(spark, data_dir)
    ) == reference_hotspot_clusters(totals)


def test_smoothed_rates_match_linear_system_solution(spark, data_dir, sql):
    zones, rates, smoothed = zip(
        *sorted(collect_rows(places.smooth_zone_rates(spark, data_dir)))
    )
    assert dict(zip(zones, rates)) == {
        row["zcta"]: row["rate"]
        for row in sql.result("rate_autocorrelation").to_pylist()
    }
    edges = {
        (row["zcta"], row["neighbor_zcta"])
        for row in sql.result("zone_adjacency").to_pylist()
    }
    adjacency = np.array(
        [[(zone, other) in edges for other in zones] for zone in zones], dtype=float
    )
    adjacency += np.diag(adjacency.sum(axis=1) == 0)
    expected = np.linalg.solve(
        2 * np.eye(len(zones)) - adjacency / adjacency.sum(axis=1, keepdims=True), rates
    )
    np.testing.assert_allclose(smoothed, expected, rtol=1e-10)


def test_equal_rates_stay_unchanged_and_have_no_autocorrelation(spark):
    rates_df = make_df(
        spark, "zcta string, rate double", [(zone, 0.1) for zone in "abcde"]
    )
    edges = [("a", "b"), ("a", "c"), ("a", "d"), ("e", "uninhabited")]
    adjacency_df = make_df(
        spark,
        "zcta string, neighbor_zcta string",
        edges + [pair[::-1] for pair in edges],
    )
    assert sorted(collect_rows(smooth_zone_rates(rates_df, adjacency_df))) == [
        (zone, 0.1, 0.1) for zone in "abcde"
    ]
    actual = collect_rows(
        rate_autocorrelation(rates_df, adjacency_df).orderBy("zcta"),
        "neighbor_count",
        "local_i",
    )
    assert actual == [(3, None), (1, None), (1, None), (1, None), (0, None)]
