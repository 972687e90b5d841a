from collections import Counter
from datetime import date, timedelta
from itertools import product
from math import floor

import numpy as np
import pytest

from blottermap.operators import daily_series, rate_model, zone_profiles
from blottermap.operators.emerging import (
    _select_disjoint_clusters,
    emerging_hotspots,
    zone_locations,
)
from blottermap.operators.forecast import forecast_neighborhood_totals
from blottermap.operators.imputation import impute_neighborhood
from blottermap.operators.staging import stage_acs
from blottermap.queries.analysis import patterns, places
from tests.builders import (
    make_df,
    offense,
    collect_rows,
    square,
    make_staged_offenses,
    table,
)

ZONE_SCHEMA = "zcta string, total_offenses bigint, population bigint, poverty_rate_pct double, median_income int"


def test_weather_regression_matches_least_squares_on_zero_filled_series(
    spark, data_dir, sql
):
    weather = (
        sql.query("FROM weather_daily", uses=[])
        .to_pandas()
        .dropna()
        .set_index("obs_date")
    )
    offenses = sql.result("parsed_offenses").to_pandas()
    grouped = offenses[offenses.event_date.isin(weather.index)].groupby(
        ["event_date", "neighborhood", "offense_category"]
    )
    series = grouped.amount.sum().unstack([1, 2]).reindex(weather.index).fillna(0)
    elapsed_years = [(day - date(2022, 1, 1)).days / 365.25 for day in weather.index]
    design_matrix = np.column_stack(
        [np.ones(len(weather)), weather.temp_max_c, weather.precip_mm, elapsed_years]
    )
    coefficients, residuals, *_ = np.linalg.lstsq(design_matrix, series)
    total_sums_of_squares = (series.var(ddof=0) * len(weather)).to_numpy()

    fits = {
        (name, category): fit
        for name, category, *fit in collect_rows(
            patterns.weather_regression(spark, data_dir)
        )
    }
    assert set(fits) == set(series.columns)
    for key, beta, rss, tss in zip(
        series.columns, coefficients.T, residuals, total_sums_of_squares
    ):
        assert fits[key] == (
            pytest.approx([*beta, 1 - rss / tss], abs=1e-10) if tss else [None] * 5
        )


def test_weather_regression_is_null_when_predictors_are_collinear(spark):
    weather = [
        {
            "obs_date": date(2023, 3, day),
            "temp_max_c": day**2,
            "precip_mm": 0.1 * day**2,
        }
        for day in range(1, 20)
    ]
    fit_df = daily_series.weather_regression(
        make_staged_offenses(spark, [offense()]), table(spark, "weather_daily", weather)
    )
    assert collect_rows(fit_df) == [("North", "Theft", None, None, None, None, None)]


def test_rate_model_satisfies_maximum_likelihood_conditions(spark, data_dir, sql):
    zones = (
        sql.result("demographics")
        .to_pandas()
        .dropna(subset=["poverty_rate_pct", "median_income"])
    )
    fitted = zones.merge(
        patterns.zone_rate_model(spark, data_dir).toArrow().to_pandas(), how="outer"
    )
    design_matrix = np.column_stack(
        [np.ones(len(zones)), fitted.poverty_rate_pct, fitted.median_income]
    )
    np.testing.assert_allclose(
        fitted.expected_offenses @ design_matrix,
        fitted.total_offenses @ design_matrix,
        rtol=1e-9,
    )
    log_rates = np.log(fitted.expected_offenses / fitted.population)
    np.testing.assert_allclose(
        design_matrix @ np.linalg.lstsq(design_matrix, log_rates)[0],
        log_rates,
        rtol=1e-9,
    )
    np.testing.assert_allclose(
        fitted.excess_ratio, fitted.total_offenses / fitted.expected_offenses
    )


@pytest.mark.parametrize(
    ("zones", "expected"),
    [
        pytest.param(
            [(1, 100, 0.1, 9), (7, 300, 0.1, 9)], [2, 6], id="constant predictors"
        ),
        pytest.param(
            [(10**6, 1, 1.0, 10), (1, 10**6, 2.0, 20)],
            [10**6, 1],
            id="collinear and steep",
        ),
        pytest.param([(0, 10, 1.0, 1), (0, 10, 2.0, 5)], [None] * 2, id="no offenses"),
        pytest.param(
            [(5, 10, 1.0, 1), (3, 10, 1.0, 2), (0, 10, 2.0, 1)],
            [None] * 3,
            id="maximum at infinity",
        ),
    ],
)
def test_rate_model_handles_degenerate_inputs(spark, zones, expected):
    fitted_df = rate_model.zone_rate_model(
        make_df(
            spark, ZONE_SCHEMA, [(str(code), *zone) for code, zone in enumerate(zones)]
        )
    )
    assert [row[2] for row in sorted(collect_rows(fitted_df))] == pytest.approx(
        expected
    )


def assert_converged(clustered_df, mart):
    totals = (
        mart.groupby(["zcta", "offense_category"])
        .offense_count.sum()
        .unstack(fill_value=0)
    )
    totals = totals[totals.sum(axis=1) > 0]
    zones, weights, clusters, distances = map(
        np.array, zip(*sorted(collect_rows(clustered_df)))
    )
    assert dict(zip(zones, weights)) == totals.sum(axis=1).to_dict() and set(
        clusters
    ) == set(range(5))
    profiles = totals.to_numpy() / weights[:, None]
    centroids = [
        np.average(profiles[clusters == i], axis=0, weights=weights[clusters == i])
        for i in range(5)
    ]
    centroid_distances = np.linalg.norm(profiles[:, None] - np.array(centroids), axis=2)
    np.testing.assert_allclose(
        distances, centroid_distances[np.arange(len(zones)), clusters], atol=1e-9
    )
    np.testing.assert_allclose(distances, centroid_distances.min(axis=1), atol=1e-6)


def make_category_mart(spark, counts):
    schema = (
        "zcta string, offense_category string, offense_count bigint, month_start date"
    )
    return make_df(spark, schema, [(*row, date(2023, 1, 1)) for row in counts])


def test_zone_clustering_converges(spark, data_dir, sql):
    assert_converged(
        patterns.cluster_zone_profiles(spark, data_dir),
        sql.result("shown_zone_mart").to_pandas(),
    )


def test_zones_differing_only_in_rare_categories_form_five_clusters(spark):
    rare_by_zone = {
        "a": "uuuu",
        "b": "uuuv",
        "c": "vvvv",
        "d": "wwxx",
        "e": "wwwx",
        "f": "yyyy",
        "g": "uuuu",
    }
    counts = [(zone, "large", 9) for zone in rare_by_zone] + [
        (zone, category, 1) for zone in rare_by_zone for category in rare_by_zone[zone]
    ]
    mart_df = make_category_mart(spark, counts)
    assert_converged(
        zone_profiles.cluster_zone_profiles(mart_df, start_categories=1),
        mart_df.toArrow().to_pandas(),
    )


def test_each_distinct_profile_gets_own_cluster_when_fewer_than_k(spark):
    counts = [
        ("a", "x", 1),
        ("a", "y", 2),
        ("b", "x", 2),
        ("b", "y", 4),
        ("b", "z", 0),
        ("c", "x", 1),
        ("d", "x", 0),
    ]
    assignments = sorted(
        collect_rows(
            zone_profiles.cluster_zone_profiles(make_category_mart(spark, counts))
        )
    )
    assert assignments in [
        [("a", 3, label, 0.0), ("b", 6, label, 0.0), ("c", 1, 1 - label, 0.0)]
        for label in (0, 1)
    ]


def test_forecast_outperforms_seasonal_naive_baseline(spark, data_dir, sql):
    totals = (
        sql.result("mart_neighborhood")
        .to_pandas()
        .groupby(["neighborhood", "report_month"])
        .offense_count.sum()
    )
    test_months = sorted({month for _, month in totals.index})[-13:-1]
    train_neighborhoods = {
        name for name, month in totals.index if month < test_months[0]
    }
    rows = collect_rows(patterns.forecast_neighborhood_totals(spark, data_dir))
    assert {row[:2]: row[2] for row in rows} == {
        key: totals.get(key, 0) for key in product(train_neighborhoods, test_months)
    }
    baseline_error = sum(
        abs(actual - totals.get((name, month.replace(year=month.year - 1)), 0))
        for name, month, actual, _ in rows
    )
    assert (
        sum(abs(actual - forecast) for *_, actual, forecast in rows)
        < 0.9 * baseline_error
    )


@pytest.mark.parametrize("months", [15, 51])
def test_forecast_has_no_leakage_from_test_months(spark, months):
    def run_forecast(test_count):
        counts = [50 + i % 12 for i in range(months - 13)] + [test_count] * 13
        rows = [
            ("North", date(2022 + i // 12, i % 12 + 1, 1), count)
            for i, count in enumerate(counts)
        ]
        mart_df = make_df(
            spark, "neighborhood string, report_month date, offense_count bigint", rows
        )
        return dict(
            collect_rows(
                forecast_neighborhood_totals(mart_df), "report_month", "forecast"
            )
        )

    baseline = run_forecast(0)
    assert (
        len(baseline) == 12
        and all(50 <= value <= 61 for value in baseline.values())
        and baseline == run_forecast(10_000)
    )


def test_forecast_is_robust_to_outlier_training_month(spark):
    months = [date(2022 + i // 12, i % 12 + 1, 1) for i in range(51)]
    rows = [
        (name, month, 100) for name, month in product(["North", "South"], months)
    ] + [("North", months[20], 10**6)]
    mart_df = make_df(
        spark, "neighborhood string, report_month date, offense_count bigint", rows
    )
    assert all(
        95 <= forecast <= 105
        for *_, forecast in collect_rows(forecast_neighborhood_totals(mart_df))
    )


def forecast_from_six_years(spark, count_fn):
    """Return forecasts by neighborhood and calendar month, trained on six years of ``count_fn(name, month)``."""
    months = [date(2019 + i // 12, i % 12 + 1, 1) for i in range(85)]
    rows = [
        (name, month, count_fn(name, month))
        for name, month in product(["Beach", "Town"], months)
    ]
    mart_df = make_df(
        spark,
        "neighborhood string, report_month date, offense_count bigint",
        [row for row in rows if row[2]],
    )
    return {
        (name, month.month): forecast
        for name, month, _, forecast in collect_rows(
            forecast_neighborhood_totals(mart_df)
        )
    }


def test_forecast_uses_oldest_training_month(spark):
    def run_forecast(oldest_count):
        return forecast_from_six_years(
            spark,
            lambda name, month: (
                oldest_count if (name, month) == ("Town", date(2019, 1, 1)) else 100
            ),
        )

    assert 100 == run_forecast(100)["Town", 1] < run_forecast(120)["Town", 1]


def test_forecast_preserves_per_neighborhood_seasonality(spark):
    forecasts = forecast_from_six_years(
        spark,
        lambda name, month: 20_000 if name == "Town" else 5_000 * (month.month == 7),
    )
    assert [forecasts["Beach", month] for month in (6, 7)] == pytest.approx(
        [0, 5_000], abs=50
    )


def test_nowcast_outperforms_reported_totals_in_backtests(spark, data_dir, sql):
    query = """
        SELECT zcta, event_date, report_date, amount FROM zoned_offenses
        WHERE zcta IS NOT NULL AND report_date <= _loaded_at::DATE AND event_date >= '2022-01-01'
    """
    offenses = sql.query(query, uses=["zoned_offenses"]).to_pandas()
    offenses["month"] = [day.replace(day=1) for day in offenses.event_date]
    nowcast = patterns.late_report_nowcast(spark, data_dir).toArrow().to_pandas()
    latest_report_date = offenses.report_date.max()
    assert set(nowcast.as_of) == {
        latest_report_date - timedelta(lag_days)
        for lag_days in (0, *range(360, 691, 30))
    }
    for as_of, rows in nowcast.groupby("as_of"):
        occurred = offenses[offenses.event_date <= as_of]
        reported = occurred[occurred.report_date <= as_of]
        assert len(
            rows
        ) == 12 * reported.zcta.nunique() and rows.month_start.max() == as_of.replace(
            day=1
        )
        for column, source in (("actual", occurred), ("reported", reported)):
            totals = source.groupby(["zcta", "month"]).amount.sum().to_dict()
            assert list(rows[column]) == [
                totals.get(key, 0) for key in zip(rows.zcta, rows.month_start)
            ]

    def compute_error_ratio(df):
        return ((df.estimate - df.actual) ** 2).sum() / (
            (df.reported - df.actual) ** 2
        ).sum()

    backtests = nowcast[nowcast.as_of < latest_report_date].drop(columns="zcta")
    assert (nowcast.estimate >= nowcast.reported).all()
    assert (
        compute_error_ratio(backtests) < 1
        and compute_error_ratio(backtests.groupby(["as_of", "month_start"]).sum())
        < 1 / 3
    )


def test_imputation_outperforms_coarse_grid_on_held_out_rows(spark, data_dir, sql):
    rows = """
        SELECT open_data_lat AS lat, open_data_lon AS lon, neighborhood,
            CASE WHEN neighborhood IS NULL THEN 'blank' WHEN day(report_date) <= 5 THEN 'test' ELSE 'train' END AS role
        FROM parsed_offenses WHERE abs(lat) <= 90 AND abs(lon) <= 180
    """
    rows = [
        tuple(row.values())
        for row in sql.query(rows, uses=["parsed_offenses"]).to_pylist()
    ]
    role_counts = Counter((lat, lon, role) for lat, lon, _, role in rows)
    result = {
        (lat, lon): values
        for lat, lon, *values in collect_rows(
            places.impute_neighborhood(spark, data_dir)
        )
    }
    expected_points = {(lat, lon) for lat, lon, role in role_counts if role != "train"}
    assert {point: values[:2] for point, values in result.items()} == {
        point: [role_counts[*point, "test"], role_counts[*point, "blank"]]
        for point in expected_points
    }

    votes = Counter(
        (floor(16 * lat), floor(16 * lon), name)
        for lat, lon, name, role in rows
        if role == "train"
    )
    label_by_cell = {vote[:2]: vote[2] for vote, _ in reversed(votes.most_common())}
    test_rows = [row[:3] for row in rows if row[3] == "test"]
    baseline_errors = sum(
        label_by_cell.get((floor(16 * lat), floor(16 * lon))) != name
        for lat, lon, name in test_rows
    )
    assert (
        sum(result[lat, lon][2] != name for lat, lon, name in test_rows)
        < baseline_errors / 4
    )


def test_imputation_covers_distant_points_using_only_training_rows(spark):
    distant_unlabelled = offense(
        neighborhood=None, open_data_lat="-90", open_data_lon="180"
    )
    offenses = [
        offense(report_date=None),
        distant_unlabelled,
        *[offense(neighborhood="Held out", report_date="3/5/2023")] * 3,
    ]
    imputed_df = impute_neighborhood(make_staged_offenses(spark, offenses))
    assert sorted(collect_rows(imputed_df)) == [
        (-90.0, 180.0, 0, 1, "North"),
        (0.5, 0.5, 3, 0, "North"),
    ]


def test_hotspots_are_disjoint_and_match_source_totals(spark, data_dir, sql):
    monthly_rows = sql.result("join_nearest_vintage").to_pylist()
    membership_counts = Counter()
    hotspots = places.emerging_hotspots(spark, data_dir).toArrow().to_pylist()
    for hotspot in hotspots:
        hotspot_rows = [
            row
            for row in monthly_rows
            if row["zcta"] in hotspot["zones"].split(",")
            if hotspot["first_month"] <= row["month_start"] <= hotspot["last_month"]
        ]
        assert (
            hotspot["observed"]
            == sum(row["offense_count"] for row in hotspot_rows)
            > hotspot["expected"]
        )
        membership_counts.update(
            (hotspot["kind"], row["zcta"], row["month_start"]) for row in hotspot_rows
        )
    assert set(membership_counts.values()) == {1}
    assert (
        max(hotspot["last_month"] for hotspot in hotspots)
        <= sql.result("freshness")["data_through"][0].as_py()
    )


def test_scan_detects_only_injected_hotspots_after_adjusting_for_population_and_weather(
    spark,
):
    rng = np.random.default_rng(4)
    populations = {f"{i:05d}": int(rng.integers(2_000, 50_000)) for i in range(40)}
    max_temps = {
        date(2022 + i // 12, i % 12 + 1, 1): rng.uniform(0, 30) for i in range(36)
    }

    def simulate_count(zone, month):
        is_surge = zone in ("00010", "00011", "00012") and date(
            2023, 3, 1
        ) <= month <= date(2023, 7, 1)
        mean = (
            populations[zone]
            * 0.003
            * np.exp(0.03 * max_temps[month])
            * (2.5 if is_surge or zone == "00030" else 1)
        )
        outlier_count = 500 * ((zone, month) == ("00020", date(2022, 5, 1)))
        return int(rng.poisson(mean)) + outlier_count

    mistyped_date_row = ("00001", date(2062, 3, 1), 9)
    counts = [
        mistyped_date_row,
        *(
            (zone, month, simulate_count(zone, month))
            for zone, month in product(populations, max_temps)
        ),
    ]
    weather = [
        {
            "obs_date": month + timedelta(3),
            "temp_max_c": max_temp,
            "precip_mm": rng.uniform(),
        }
        for month, max_temp in max_temps.items()
    ]
    hotspots_df = emerging_hotspots(
        make_df(spark, "zcta string, month_start date, offense_count bigint", counts),
        stage_acs(
            table(
                spark,
                "acs_zcta",
                [
                    {"zcta": zone, "acs_year": "2022", "population": populations[zone]}
                    for zone in populations
                ],
            )
        ),
        table(spark, "weather_daily", weather),
        table(
            spark,
            "zcta_reference",
            [
                {"zcta": zone, "intpt_lat": int(zone) / 16, "intpt_lon": 0.0}
                for zone in populations
            ],
        ),
    )
    assert collect_rows(hotspots_df, "kind", "zones", "first_month", "last_month") == [
        ("emerging", "00010,00011,00012", date(2023, 3, 1), date(2023, 7, 1)),
        ("persistent", "00030", date(2022, 1, 1), date(2024, 12, 1)),
    ]


@pytest.mark.parametrize("n_surging", [4, 14])
def test_long_surge_is_one_hotspot_despite_missing_month_and_reference_point(
    spark, n_surging
):
    rng = np.random.default_rng(5)
    months = [date(2022 + i // 12, i % 12 + 1, 1) for i in range(50) if i != 22]
    lon_by_zone = {f"{i:05d}": i / 16 + (i >= n_surging) for i in range(200)}
    surge_zones = list(lon_by_zone)[:n_surging]
    first_month = date(2023, 6, 1)
    last_month = date(2024, 8, 1)
    counts = [
        (
            zone,
            month,
            int(
                rng.poisson(
                    300
                    if zone in surge_zones and first_month <= month <= last_month
                    else 100
                )
            ),
        )
        for zone, month in product(lon_by_zone, months)
    ]
    reference_points = [
        {"zcta": zone, "intpt_lat": 0.0, "intpt_lon": lon}
        for zone, lon in lon_by_zone.items()
        if zone != "00001"
    ]
    boundaries = [{"zcta": "00001", "geom": [[square(1 / 16, 0.0, 0.01)]]}]
    census = [
        {"zcta": zone, "acs_year": "2022", "population": 10_000} for zone in lon_by_zone
    ]
    hotspots_df = emerging_hotspots(
        make_df(spark, "zcta string, month_start date, offense_count bigint", counts),
        stage_acs(table(spark, "acs_zcta", census)),
        table(spark, "weather_daily", []),
        zone_locations(
            table(spark, "zcta_reference", reference_points),
            table(spark, "zcta_geometry", boundaries),
        ),
    )
    expected = [("emerging", ",".join(surge_zones), first_month, last_month)]
    assert (
        collect_rows(hotspots_df, "kind", "zones", "first_month", "last_month")
        == expected
    )


def test_scan_detects_weak_surge_significant_only_across_many_zones(spark):
    months = [date(2022, i, 1) for i in range(1, 13)]
    lon_by_zone = {f"{i:05d}": i / 64 + 9 * (i >= 100) for i in range(300)}
    surge_zones = list(lon_by_zone)[:100]
    first_month = months[4]
    last_month = months[5]
    counts = [
        (
            zone,
            month,
            134 if zone in surge_zones and first_month <= month <= last_month else 100,
        )
        for zone, month in product(lon_by_zone, months)
    ]
    census = [
        {"zcta": zone, "acs_year": "2022", "population": 10_000} for zone in lon_by_zone
    ]
    hotspots_df = emerging_hotspots(
        make_df(spark, "zcta string, month_start date, offense_count bigint", counts),
        stage_acs(table(spark, "acs_zcta", census)),
        table(spark, "weather_daily", []),
        table(
            spark,
            "zcta_reference",
            [
                {"zcta": zone, "intpt_lat": 0.0, "intpt_lon": lon_by_zone[zone]}
                for zone in lon_by_zone
            ],
        ),
    )
    expected = [("emerging", ",".join(surge_zones), first_month, last_month)]
    assert (
        collect_rows(hotspots_df, "kind", "zones", "first_month", "last_month")
        == expected
    )


def test_disjoint_hotspots_are_selected_greedily_without_collecting_to_driver(
    spark, monkeypatch
):
    schema = "kind string, center_zcta string, zones array<string>, first_month int, last_month int, score double"
    overlapping_rows = [
        ("emerging", str(i), [str(i), str(i + 1)], 1, 3, 9.0 - i // 2) for i in range(5)
    ]
    other_rows = [
        ("emerging", "1", ["1", "2"], 4, 5, 1.0),
        *(("persistent", center, ["1"], 1, 9, 2.0) for center in "10"),
    ]
    candidates_df = make_df(spark, schema, overlapping_rows + other_rows)
    with monkeypatch.context() as patch:
        for action in ("toArrow", "toPandas", "collect"):
            patch.setattr(type(candidates_df), action, None)
        selected_df = _select_disjoint_clusters(candidates_df)
    expected_emerging = [
        ("emerging", "0", 1),
        ("emerging", "1", 4),
        ("emerging", "2", 1),
        ("emerging", "4", 1),
    ]
    assert sorted(collect_rows(selected_df, "kind", "center_zcta", "first_month")) == [
        *expected_emerging,
        ("persistent", "0", 1),
    ]
