from collections import Counter

import pytest

from blottermap.operators.estimates import SAMPLED_COLUMNS, frequent_addresses
from blottermap.queries.analysis import patterns, places
from tests.builders import collect_rows, table


def test_approx_distinct_cases_is_within_tolerance_at_every_grain(spark, data_dir, sql):
    exact = """
        SELECT neighborhood, report_month, count(DISTINCT case_number) AS cases FROM parsed_offenses
        WHERE case_number IS NOT NULL AND neighborhood IS NOT NULL AND report_month IS NOT NULL
        GROUP BY CUBE (neighborhood, report_month)
    """
    exact = sql.query(exact, uses=["parsed_offenses"]).to_pylist()
    exact = {(row["neighborhood"], row["report_month"]): row["cases"] for row in exact}
    estimates = collect_rows(patterns.approx_distinct_cases(spark, data_dir))
    assert {
        (name, month): cases for _, name, month, cases in estimates
    } == pytest.approx(exact, rel=0.03, abs=1)
    grains = {
        (grain, name is not None, month is not None)
        for grain, name, month, _ in estimates
    }
    assert grains == {
        ("both", True, True),
        ("neighborhood", True, False),
        ("month", False, True),
        ("all", False, False),
    }


def test_frequent_addresses_includes_address_at_threshold_in_long_tail(spark):
    addresses = ["just enough" if i % 1000 == 0 else f"rare {i}" for i in range(20_000)]
    addresses[1:20] = ["too few"] * 19
    addresses[101:601] = [" busy ", "busy"] * 250
    offenses_df = table(
        spark,
        "offenses",
        [{"address": address} for address in addresses + [None, "", " "] * 1000],
    )
    assert dict(collect_rows(frequent_addresses(offenses_df))) == {
        "just enough": 20,
        "busy": 500,
    }


def test_stratified_sample_is_representative_and_weighted_per_zone(
    spark, data_dir, sql
):
    zoned_rows = (
        sql.result("join_point_in_polygon")
        .select(["zcta", *SAMPLED_COLUMNS])
        .to_pylist()
    )
    population = [tuple(row.values()) for row in zoned_rows if row["zcta"]]
    sample = collect_rows(places.sample_map_points(spark, data_dir))
    zone_sizes = Counter(row[0] for row in population)
    sample_sizes = Counter(row[0] for row in sample)
    assert max(zone_sizes.values()) > 1000 and sample_sizes == {
        zone: min(size, 100) for zone, size in zone_sizes.items()
    }
    assert Counter(row[:-1] for row in sample) <= Counter(population)
    assert all(row[-1] == zone_sizes[row[0]] / sample_sizes[row[0]] for row in sample)
    for get_feature in (lambda row: row[2], lambda row: row[4] and row[4].year):
        sample_counts = Counter((row[0], get_feature(row)) for row in sample)
        for (zone, value), count in Counter(
            (row[0], get_feature(row)) for row in population
        ).items():
            assert sample_counts[zone, value] / sample_sizes[zone] == pytest.approx(
                count / zone_sizes[zone], abs=0.25
            )
