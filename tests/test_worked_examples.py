"""Check queries on small synthetic datasets against hand-calculated results."""

import json
from datetime import date, timedelta
from math import sqrt

import pytest

from blottermap.plans.mart_build import build_marts
from blottermap.queries.analysis import patterns, places
from blottermap.queries.dashboard import bulk, totals, weather, zones
from blottermap.queries.loading import scans
from blottermap.queries.modeling import audits
from blottermap.queries.workspace import open_warehouse
from tests.builders import (
    acs_file,
    append_parquet_files,
    day,
    geojson_feature,
    make_numbered_rows,
    offense,
    collect_rows,
    make_sample_dataset,
    square,
)


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a query on the sample dataset with table overrides and collects a set of rows."""

    def run_query(query, offenses=(), **table_overrides):
        return set(
            collect_rows(
                query(
                    spark,
                    append_parquet_files(
                        tmp_path,
                        **make_sample_dataset(
                            offenses=list(offenses), **table_overrides
                        ),
                    ),
                )
            )
        )

    return run_query


def on(occur_date: str, count: int = 1, **fields) -> dict:
    return offense(occur_date=occur_date, offense_count=str(count), **fields)


def test_heatmap_averages_over_years_with_data(answer):
    offenses = [
        on("1/5/2022", 1),
        on("1/5/2024", 2),
        on("1/6/2024", 2),
        on("2/1/2023", 7),
        on("1/1/2021", 99),
    ]
    assert answer(weather.heatmap, offenses) == {(1, "Theft", 2.5), (2, "Theft", 7.0)}


def test_seasonality_averages_monthly_series(answer):
    # March 2023 has two mart rows in one zone, so its 4 mm of precipitation is counted twice.
    offenses = [
        on("3/1/2022", 2),
        on("3/1/2023", 1),
        on("3/1/2023", 2, offense_type="Car"),
        on("4/1/2023"),
    ]
    weather_rows = [
        (date(2022, 3, 1), 10.0, 1.0),
        (date(2023, 3, 1), 14.0, 1.5),
        (date(2023, 3, 2), 16.0, 2.5),
    ]
    weather_rows = [
        dict(zip(("obs_date", "temp_max_c", "precip_mm"), row)) for row in weather_rows
    ]
    expected = {(3, "Mar", 3, 12.5, 4.5), (4, "Apr", 1, None, None)}
    assert answer(weather.seasonality, offenses, weather_daily=weather_rows) == expected


def test_anomaly_scores_use_zero_filled_28_day_baseline(answer):
    scores = answer(
        patterns.daily_anomaly_scores, [on("3/1/2023", 28), on("3/29/2023", 8)]
    )
    assert {row[1]: row[2:] for row in scores} == {
        date(2023, 3, 1): (28, 0, 0, None),
        date(2023, 3, 29): pytest.approx((8, 1, sqrt(28), 7 / sqrt(28))),
    }


def test_daily_correlation_counts_days_without_offenses(answer):
    weather_rows = [
        {
            "obs_date": date(2023, 3, n),
            "temp_max_c": 10.0 * n,
            "precip_mm": float(n == 1),
        }
        for n in (1, 2, 3)
    ]
    (row,) = answer(
        patterns.daily_weather_correlation,
        [on("3/2/2023"), on("3/3/2023", 2)],
        weather_daily=weather_rows,
    )
    assert row == pytest.approx(("00001", "Theft", 3, 1.0, -sqrt(3) / 2))


def test_lag_percentiles_use_nearest_rank(answer):
    report_dates = [
        date(2023, 3, 5) + timedelta(lag) for lag in (-1, 0, 0, 1, 2, 3, 5, 8, 13, 40)
    ]
    offenses = [
        on("3/5/2023", 9, report_date=f"{report_date:%m/%d/%Y}")
        for report_date in report_dates
    ]
    assert answer(patterns.report_lag_percentiles, offenses) == {
        ("Theft", 2023, 10, 1, 2, 13, 40)
    }


def test_neighborhood_kpis_compare_calendar_months(answer):
    counts = {
        "March 2022": 8,
        "February 2023": 3,
        "MARCH 2023": 1,
        "March 2023": 1,
        "May 2023": 5,
    }
    offenses = [
        offense(report_month_year=label, offense_count=str(count))
        for label, count in counts.items()
    ]
    assert {row[2:] for row in answer(totals.neighborhood_kpis, offenses)} == {
        (date(2022, 3, 1), 8, None, None, 8),
        (date(2023, 2, 1), 3, None, None, 11),
        (date(2023, 3, 1), 2, -33.3, -75.0, 5),
        (date(2023, 5, 1), 5, None, None, 10),
    }


def test_cube_distinguishes_null_values_from_subtotals(answer):
    cube = answer(
        totals.filter_cube, [offense(), offense(neighborhood=None, offense_count="2")]
    )
    assert len(cube) == 12
    neighborhood_totals = {
        (row[1], row[4], row[6]) for row in cube if not row[0] and not row[2]
    }
    assert neighborhood_totals == {
        (True, "North", 1),
        (True, None, 2),
        (False, None, 3),
    }


def test_points_split_into_separate_tiles_at_higher_zoom_levels(answer):
    offenses = [
        offense(open_data_lat="-0.0001", open_data_lon=lon, offense_count="2")
        for lon in ("0", "1")
    ]
    tiles = answer(places.map_tile_counts, offenses)
    assert {tile for tile in tiles if tile[0] < 10} == {
        (8, 128, 128, 2, 4),
        (9, 256, 256, 1, 2),
        (9, 257, 256, 1, 2),
    }
    assert (16, 32768 + 182, 32768, 1, 2) in tiles and len(tiles) == 17


def test_reconciliation_reports_first_map_exclusion_reason(answer):
    offenses = [
        *[on("3/5/2023", 2)] * 2,
        offense(occur_date=None, report_date=None, open_data_lat=None),
        offense(open_data_lat=None, report_month_year=" "),
        on("1/1/2020", open_data_lat="9"),
        on("1/1/2020", occur_time="2400"),
    ]
    assert answer(audits.reconcile_marts, offenses) == {
        (True, True, "shown", 2, 4),
        (True, False, "no_date", 1, 1),
        (False, True, "no_point", 1, 1),
        (True, True, "no_zone", 1, 1),
        (True, False, "before_floor", 1, 1),
    }


def test_new_boundary_release_reassigns_offense_zones(answer):
    boundary_features = make_numbered_rows(
        "feature_no", "feature_json", [geojson_feature("00003", [square(1.25, 0.0)])]
    )
    offenses = [offense(open_data_lon=lon) for lon in ("0.5", "1.5", "1.6", "2.1", "7")]
    assert answer(
        places.rezone_offenses, offenses, boundary_features=boundary_features
    ) == {
        ("00001", None, 1, 1),
        ("00002", "00003", 2, 2),
        (None, "00003", 1, 1),
        (None, None, 1, 1),
    }


def test_label_point_on_boundary_is_covered_by_own_zone_but_assigned_to_neighbor(
    answer,
):
    points = [
        {"zcta": zcta, "intpt_lat": 0.5, "intpt_lon": lon}
        for zcta, lon in [("00002", 1.0), ("00009", 1.5)]
    ]
    assert answer(audits.check_zone_points, zcta_reference=points) == {
        ("00001", True, None, None, None, None),
        ("00002", True, 0.5, 1.0, True, "00001"),
        ("00009", False, 0.5, 1.5, None, "00002"),
    }


def test_shares_are_computed_per_zone_and_neighborhood_with_alphabetical_tiebreak(
    answer,
):
    offenses = [
        offense(),
        offense(neighborhood="East"),
        offense(open_data_lon="1.5", offense_count="3"),
    ]
    assert answer(zones.zone_neighborhood_shares, offenses) == {
        ("00001", "East", 1, 0.5, 1.0, True),
        ("00001", "North", 1, 0.5, 0.25, False),
        ("00002", "North", 3, 1.0, 0.75, True),
    }


def test_reloaded_duplicates_count_only_rows_from_earlier_loads(answer):
    padded = offense(report_month_year="May 2023 ", offense_count="2")
    unlabelled = offense(report_month_year=None)
    reloaded_rows = [
        row | {"_loaded_at": day(1)}
        for row in (padded, padded, unlabelled, unlabelled | {"address": ""})
    ]
    assert answer(
        audits.piled_up_rows,
        [padded, padded, padded, unlabelled, *reloaded_rows, offense(), offense()],
    ) == {
        ("May 2023 ", 5, 3, 1, 6, 6),
        (None, 3, 1, 1, 0, 1),
        ("March 2023", 2, 0, 0, 0, 0),
    }


def test_association_rules_count_cases_not_rows(spark, tmp_path):
    cases = ["AB"] * 4 + ["ABBC"] + ["A"] * 5 + ["C"] * 10
    offenses = [
        offense(case_number=str(n), offense_category=category)
        for n, categories in enumerate(cases)
        for category in categories
    ]
    rules_df = patterns.case_category_rules(
        spark, append_parquet_files(tmp_path, offenses=offenses)
    )
    assert sorted(collect_rows(rules_df)) == [
        (["A"], "B", 5, 0.5, 2.0),
        (["B"], "A", 5, 1.0, 2.0),
    ]


def test_census_audit_parses_measures_with_same_types_as_loader(answer):
    audit_rows = answer(
        scans.parse_acs_int,
        acs_files=[acs_file("2022", [["x", *["3000000000"] * 4, "00001"]])],
    )
    assert {row[0] for row in audit_rows if row[2] is None} == {
        "median_household_income"
    }


def test_mart_build_registers_layers_as_views(spark, tmp_path):
    session = spark.newSession()
    view_names = build_marts(
        open_warehouse(session, append_parquet_files(tmp_path, **make_sample_dataset()))
    ).register_views()
    assert len(view_names) == 9 and all(
        session.catalog.tableExists(name) for name in view_names
    )
    enriched_df = session.sql(
        "select zcta, daily_high_temp_c from offenses_with_weather order by zcta"
    )
    assert collect_rows(enriched_df) == [("00001", 10.0), ("00002", None)]


def test_invalid_filter_sets_are_reported_and_skipped(spark, answer, caplog):
    filter_sets = [{"filter_id": 1}, {"filter_id": 2, "end_month": "2023-13"}]
    assert answer(bulk.filtered_trend, [offense()], filter_sets=filter_sets) == {
        (1, "March 2023", "2023-03", 1)
    }
    (warning,) = [
        record for record in caplog.records if record.name.startswith("blottermap")
    ]
    assert [
        json.loads(line) for (line,) in collect_rows(spark.read.text(warning.args[1]))
    ] == filter_sets[1:]


def test_quarantine_preserves_raw_values(spark, tmp_path):
    input_dir = append_parquet_files(
        tmp_path / "in",
        offenses=[offense(), on(" 2/30/2023", -1), offense(occur_time="")],
    )
    audits.offense_quality_profile(spark, input_dir, str(tmp_path / "warehouse"))
    quarantined_df = open_warehouse(spark, input_dir, str(tmp_path / "warehouse")).read(
        "quarantined_offenses"
    )
    expected = [(" 2/30/2023", "-1", ["offense_count", "occur_date"])]
    assert (
        collect_rows(quarantined_df, "occur_date", "offense_count", "faulty_columns")
        == expected
    )
