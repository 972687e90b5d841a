"""Tests for dimension table ingestion. All invalid downloads are synthetic."""

from collections import Counter
from datetime import date

import pytest

from blottermap.plans.dimension_ingest import ingest_dimensions
from blottermap.queries.loading.loads import (
    ingest_reference_full_refresh,
    ingest_reference_incremental,
)
from blottermap.queries.workspace import open_warehouse
from blottermap.sources.checks import DIMENSIONS, DownloadValidationError
from tests.builders import (
    acs_file,
    append_parquet_files,
    collect_multiset,
    day,
    make_numbered_rows,
    collect_rows,
    make_sample_dataset,
    weather_file,
)

SAMPLE_DATASET = make_sample_dataset()
DUPLICATE_ZONE_ROWS = [["x", "1", "1", "1", "1", "00001"]] * 2


def test_incremental_load_appends_vintages_overwrites_weather_and_skips_unused_invalid_downloads(
    spark, tmp_path
):
    dataset = make_sample_dataset(
        boundary_features=[],
        acs_files=[
            acs_file("2022", DUPLICATE_ZONE_ROWS),
            SAMPLE_DATASET["acs_files"][1],
            acs_file("2024", "<html>"),
        ],
        weather_files=[
            weather_file(1, "<html>"),
            weather_file(2, {"2024-01-01": (1.5, None)}),
        ],
    )
    warehouse = open_warehouse(spark, append_parquet_files(tmp_path, **dataset))
    first_load = ingest_dimensions(warehouse, warehouse.base)
    second_load = ingest_dimensions(warehouse, warehouse.base)
    assert (first_load.tables, first_load.vintages) == (
        ["acs_zcta", "weather_daily"],
        ["2023"],
    )
    assert (second_load.tables, second_load.vintages) == (["weather_daily"], [])
    assert all(warehouse.stores(name) for name in DIMENSIONS)
    assert collect_multiset(warehouse.read("acs_zcta"), "acs_year", "population") == {
        ("2022", 1000): 2,
        ("2023", 2023): 3,
    }
    assert collect_rows(warehouse.read("weather_daily")) == [
        (date(2024, 1, 1), 1.5, None, second_load.loaded_at)
    ]
    assert warehouse.read("zcta_geometry").count() == 2


def test_missing_label_points_also_trigger_boundary_reload(spark, tmp_path):
    loaded_df = ingest_reference_incremental(
        spark, append_parquet_files(tmp_path, **make_sample_dataset(zcta_reference=[]))
    )
    assert collect_multiset(loaded_df, "table_name", "vertex_count", "reloaded") == {
        ("zcta_geometry", 5, True): 3,
        ("zcta_reference", None, True): 3,
        ("acs_zcta", None, False): 2,
        ("acs_zcta", None, True): 3,
        ("weather_daily", None, True): 2,
    }


@pytest.mark.parametrize(
    ("replaced", "message"),
    [
        ({"weather_files": []}, "weather_files: no download"),
        (
            {
                "weather_files": [
                    *SAMPLE_DATASET["weather_files"],
                    weather_file(2, '{"daily":'),
                ]
            },
            "weather_2.json: not a JSON",
        ),
        (
            {"weather_files": [weather_file(1, {"not a date": (1, 1)})]},
            "1 incomplete rows",
        ),
        ({"acs_files": SAMPLE_DATASET["acs_files"][1:]}, "download for 2022"),
        ({"acs_files": [acs_file("2022", DUPLICATE_ZONE_ROWS)]}, "1 repeated keys"),
        (
            {
                "gazetteer_files": [
                    {"file_name": "a.zip", "fetched_at": day(1), "body": b"<html>"}
                ]
            },
            "a.zip: not a usable",
        ),
        ({"boundary_features": []}, "no features"),
        (
            {
                "zone_county_lines": make_numbered_rows(
                    "line_no", "line_text", ["<html>"]
                )
            },
            "an HTML page",
        ),
    ],
)
def test_invalid_required_download_leaves_warehouse_unchanged(
    spark, tmp_path, replaced, message
):
    warehouse = open_warehouse(
        spark, append_parquet_files(tmp_path, **make_sample_dataset(**replaced))
    )
    with pytest.raises(DownloadValidationError, match=message):
        ingest_dimensions(warehouse, warehouse.base, full_refresh=True)
    assert warehouse.reopen().version == 0


def test_rejected_load_returns_existing_rows(spark, tmp_path):
    loaded_df = ingest_reference_incremental(
        spark, append_parquet_files(tmp_path, **make_sample_dataset(weather_files=[]))
    )
    assert collect_multiset(loaded_df, "reloaded") == {(False,): 7}


def test_full_refresh_matches_reference_sql(spark, data_dir, sql):
    loaded_df = ingest_reference_full_refresh(spark, data_dir)
    expected = """
        SELECT 'zcta_geometry', zcta, NULL, len(flatten(flatten(geom))) FROM scan_zone_features
        UNION ALL SELECT 'acs_zcta', zcta, acs_year, population FROM scan_acs_json WHERE acs_year >= '2022'
        UNION ALL SELECT 'weather_daily', NULL, obs_date::VARCHAR, precip_mm FROM scan_weather_json
            WHERE fetched_at = (SELECT max(fetched_at) FROM weather_files)
    """
    expected = sql.query(
        expected, uses=["scan_zone_features", "scan_acs_json", "scan_weather_json"]
    )
    actual_df = loaded_df.filter("table_name != 'zcta_reference'").selectExpr(
        "table_name",
        "zcta",
        "coalesce(acs_year, string(obs_date))",
        "coalesce(vertex_count, population, precip_mm)",
    )
    assert collect_multiset(actual_df) == Counter(
        zip(*(column.to_pylist() for column in expected.columns))
    )
    assert set(collect_rows(loaded_df, "table_name", "reloaded")) == {
        (name, True) for name in DIMENSIONS
    }
