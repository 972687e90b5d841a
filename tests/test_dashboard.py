from datetime import date

import pytest

from blottermap.operators import filters, seasons, trends, zone_stats
from blottermap.operators.enrichment import join_nearest_vintage
from blottermap.operators.filters import Filters
from blottermap.operators.marts import neighborhood_mart
from blottermap.operators.staging import stage_acs
from blottermap.queries.dashboard import totals, weather, zones
from tests.builders import make_df, offense, collect_rows, make_staged_offenses, table

ZONE_ROW = {
    "month_start date": date(2023, 1, 1),
    "zcta string": "00001",
    "neighborhood string": "North",
    "offense_category string": "Theft",
    "population bigint": 1000,
    "poverty_rate_pct double": None,
    "median_household_income int": None,
    "month_avg_high_temp_c double": None,
    "month_total_precip_mm double": None,
    "offense_count bigint": 1,
}


def zone_mart(spark, *rows):
    records = [
        [row.get(column.split()[0], default) for column, default in ZONE_ROW.items()]
        for row in rows
    ]
    return make_df(spark, ", ".join(ZONE_ROW), records)


def make_mart_from_labels(spark, counts):
    return neighborhood_mart(
        make_staged_offenses(
            spark,
            [
                offense(report_month_year=label, offense_count=count)
                for label, count in counts
            ],
        )
    )


def test_nearest_vintage_join_searches_both_directions_and_prefers_earlier_on_ties(
    spark,
):
    vintages = [
        {"zcta": "00001", "acs_year": "2022"},
        {"zcta": "00001", "acs_year": "2024", "population": 7},
    ]
    facts = [("00001", date(year, 12, 1)) for year in (1900, 2023, 2024, 2062)] + [
        ("00002", date(2022, 1, 1))
    ]
    acs_df = stage_acs(table(spark, "acs_zcta", vintages))
    joined_df = join_nearest_vintage(
        make_df(spark, "zcta string, month_start date", facts), acs_df
    )
    assert collect_rows(
        joined_df.orderBy("zcta", "month_start"), "acs_year", "population"
    ) == [
        ("2022", None),
        ("2022", None),
        ("2024", 7),
        ("2024", 7),
        (None, None),
    ]


def test_only_zone_month_filter_enforces_minimum_month(spark):
    months = [date(2021, 12, 1), date(2022, 1, 1), date(2022, 2, 1), None]
    rollup_df = make_df(
        spark,
        "month_start date, report_month date",
        [(month, month) for month in months],
    )
    request = Filters(start_month="2021-01", end_month="2022-01", category="")
    assert filters.filter_report_month(rollup_df, request).count() == 2
    assert filters.filter_hour_month(rollup_df, request).count() == 2
    assert filters.filter_zone_month(rollup_df, request).count() == 1
    assert filters.filter_report_month(rollup_df, Filters()).count() == 4


@pytest.mark.parametrize(
    "month", ["2023-13", "2023-1", "2023-01-01", "0000-01", "latest", "2023-01\n"]
)
def test_rejects_malformed_months(month):
    with pytest.raises(ValueError, match="YYYY-MM"):
        Filters(end_month=month)


def test_mom_and_yoy_changes_use_calendar_months(spark):
    counts = [
        ("January 2023", "8"),
        ("March 2023", "0"),
        ("April 2023", "3"),
        ("APRIL 2023", "1"),
        ("May 2023", "3"),
    ]
    assert collect_rows(
        trends.trend_kpis(
            make_mart_from_labels(
                spark, [*counts, ("January 2024", "9"), ("Pending", "1")]
            )
        )
    ) == [
        ("2023-01", 8, None, None),
        ("2023-03", 0, None, None),
        ("2023-04", 4, None, None),
        ("2023-05", 3, -25.0, None),
        ("2024-01", 9, None, 12.5),
    ]


def test_summary_uses_lexicographic_max_month_label(spark):
    mart_df = make_mart_from_labels(
        spark, [("September 2022", "1"), ("March 2025", "x"), (" ", "1")]
    )
    assert collect_rows(trends.mart_summary(mart_df)) == [(2, "September 2022")]


def test_top_neighborhoods_break_ties_by_name(spark):
    mart_df = neighborhood_mart(
        make_staged_offenses(
            spark,
            [
                offense(neighborhood=name)
                for name in ["b", "a", "B", "z", "z", None, None]
            ],
        )
    )
    assert collect_rows(trends.top_neighborhoods(mart_df, k=3)) == [
        ("z", 2, 1),
        ("B", 1, 2),
        ("a", 1, 3),
    ]


def test_dashboard_precipitation_scales_with_rows_per_zone(spark):
    mart_df = zone_mart(
        spark,
        *(
            {"zcta": zone, "month_total_precip_mm": 60.0}
            for zone in ("00001", "00001", "00002")
        ),
    )
    series_df = seasons.dashboard_series(mart_df)
    assert collect_rows(seasons.precip_points(series_df)) == [("2023-01-01", 3, 90.0)]
    assert collect_rows(seasons.precip_points(series_df, seasons.MONTHLY_PRECIP)) == [
        ("2023-01-01", 3, 60.0)
    ]


def test_precip_bucket_lower_bounds_are_inclusive(spark):
    amounts = [49.99, 50 - 1e-12, 100.0, 199.99, 200.0, None]
    rows = [
        {"month_start": date(2023, month, 1), "month_total_precip_mm": mm}
        for month, mm in enumerate(amounts, start=1)
    ]
    buckets_df = seasons.precip_buckets(
        seasons.dashboard_series(zone_mart(spark, *rows))
    )
    assert collect_rows(buckets_df, "bucket", "month_count") == 2 * list(
        zip(seasons.BUCKET_LABELS, [1, 1, 2, 1])
    )


def test_category_correlation_requires_six_months_and_sorts_constant_series_last(spark):
    counts = {"five": [1, 2, 3, 4, 5], "flat": [2] * 6, "sinking": [6, 5, 4, 3, 2, 1]}
    rows = [
        {
            "offense_category": category,
            "month_start": date(2023, month, 1),
            "month_total_precip_mm": month,
            "offense_count": count,
        }
        for category in counts
        for month, count in enumerate(counts[category], start=1)
    ]
    ranking_df = seasons.precip_by_category(zone_mart(spark, *rows))
    assert collect_rows(ranking_df) == [("sinking", -1.0, 6, 4), ("flat", None, 6, 2)]


def test_zero_population_rows_affect_zone_label_but_not_demographic_aggregates(spark):
    mart_df = zone_mart(
        spark,
        {"offense_count": 2, "poverty_rate_pct": 12.25},
        {
            "offense_count": 5,
            "neighborhood": "South",
            "population": 0,
            "median_household_income": 9,
        },
        {"offense_count": 9, "neighborhood": None, "population": 500},
        {"zcta": "00002", "neighborhood": None, "population": None},
    )
    assert collect_rows(zone_stats.demographics(mart_df)) == [
        ("00001", 11, 1000, 12.3, None, "South")
    ]
    assert sorted(collect_rows(zone_stats.map_figures(mart_df))) == [
        ("00001", "South", 16, 1000, 16.0),
        ("00002", None, 1, 0, 0.0),
    ]


def test_rate_on_quantile_boundary_falls_in_lower_class(spark):
    mart_df = zone_mart(
        spark,
        *(
            {"zcta": f"0000{zone}", "offense_count": count}
            for zone, count in enumerate([1, 2, 2, 2, 5, 6])
        ),
    )
    assert [
        row[2] for row in sorted(collect_rows(zone_stats.quantile_classes(mart_df)))
    ] == [1, 1, 1, 1, 4, 5]
