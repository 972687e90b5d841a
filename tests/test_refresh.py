import json
from datetime import date

import pyarrow.parquet as pq
import pytest

from blottermap.cli import main
from blottermap.plans.dimension_ingest import ingest_dimensions
from blottermap.plans.layout import ZONE_MART, imports_from_base
from blottermap.plans.mart_build import build_marts, update_zone_mart
from blottermap.plans.offense_ingest import ingest_offenses
from blottermap.queries.dashboard.totals import export_dashboard
from blottermap.queries.dashboard.zones import geo_features
from blottermap.queries.loading import loads
from blottermap.queries.workspace import open_warehouse
from blottermap.schemas import INPUT_TABLES
from blottermap.streaming.weather import read_latest_weather
from tests.builders import (
    append_parquet_files,
    write_landing_files,
    offense,
    offense_file,
    collect_rows,
    make_sample_dataset,
    table,
    weather_file,
)
from tests.comparison import DuckDbReference, assert_same_rows


@pytest.fixture(autouse=True)
def command_line_uses_the_test_session(spark, monkeypatch):
    monkeypatch.setattr("blottermap.cli.build_session", lambda master: spark)


def expected_zone_mart(output_dir, source_dir, **overrides):
    """Compute the expected zone mart in DuckDB from the tables in ``source_dir``, with ``overrides`` applied."""
    for name in INPUT_TABLES:
        arrow_table = (
            overrides[name]
            if name in overrides
            else pq.read_table(f"{source_dir}/{name}.parquet")
        )
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return DuckDbReference(str(output_dir)).result("mart_zone")


def test_refresh_builds_mart_from_refreshed_tables(spark, data_dir, sql, tmp_path):
    acs_sql = """
        FROM acs_zcta UNION ALL BY NAME
        SELECT * EXCLUDE (file_name) FROM scan_acs_json JOIN missing_vintages USING (acs_year)
    """
    weather_sql = "FROM scan_weather_json WHERE fetched_at = (SELECT max(fetched_at) FROM weather_files)"
    expected = expected_zone_mart(
        tmp_path,
        data_dir,
        offenses=sql.result("ingest_offenses_incremental"),
        acs_zcta=sql.query(acs_sql, uses=["scan_acs_json", "missing_vintages"]),
        weather_daily=sql.query(weather_sql, uses=["scan_weather_json"]),
    )
    assert_same_rows(loads.refresh_end_to_end(spark, data_dir).toArrow(), expected)


def test_rejected_dimensions_abort_refresh_before_mart_build(spark, tmp_path):
    input_dir = append_parquet_files(
        tmp_path / "in", **make_sample_dataset(weather_files=[])
    )
    root = str(tmp_path / "warehouse")
    assert loads.refresh_end_to_end(spark, input_dir, root).isEmpty()
    warehouse = open_warehouse(spark, input_dir, root)
    assert warehouse.stores("offenses") and not warehouse.has("mart_zone")


def test_readers_see_only_committed_stages_and_restart_completes_refresh(
    spark, tmp_path
):
    phases_df = loads.refresh_restart_after_stop(
        spark, append_parquet_files(tmp_path, **make_sample_dataset())
    )
    sizes = {
        (phase, name): tuple(size) for phase, name, *size in collect_rows(phases_df)
    }
    assert {
        name: (sizes["stopped", name], sizes["restarted", name]) for _, name in sizes
    } == {
        "offenses": ((3, None), (3, None)),
        "zcta_geometry": ((2, None), (2, None)),
        "zcta_reference": ((2, None), (2, None)),
        "acs_zcta": ((2, None), (5, None)),
        "weather_daily": ((1, None), (2, None)),
        "mart_neighborhood": ((2, 3), (2, 8)),
        "mart_zone": ((2, 3), (2, 8)),
    }


def test_incremental_zone_mart_matches_full_rebuild(spark, data_dir, sql, tmp_path):
    expected = expected_zone_mart(
        tmp_path, data_dir, offenses=sql.result("ingest_offenses_incremental")
    )
    assert_same_rows(
        loads.refresh_zone_mart_incremental(spark, data_dir).toArrow(), expected
    )


def test_zone_mart_update_rewrites_only_changed_month_partitions(spark, tmp_path):
    unchanged = offense(occur_date="1/1/2023")
    before = [unchanged, offense(occur_date="2/1/2023"), offense(occur_date="3/1/2023")]
    after = [
        unchanged,
        offense(occur_date="2/1/2023", offense_count="x"),
        offense(occur_date="7/4/1999"),
    ]
    warehouse = open_warehouse(
        spark, append_parquet_files(tmp_path, **make_sample_dataset(offenses=before))
    )
    warehouse.commit(imports_from_base(warehouse, ["offenses"]))
    build_marts(warehouse, [ZONE_MART])
    initial_partitions = set(warehouse.folders("mart_zone"))

    ingest_offenses(
        warehouse, table(spark, "offense_files", [offense_file(1, "2023", after)])
    )
    assert update_zone_mart(warehouse) == [
        date(1999, 7, 1),
        date(2023, 2, 1),
        date(2023, 3, 1),
    ]
    assert update_zone_mart(warehouse) == []
    totals = dict(
        collect_rows(warehouse.read("mart_zone"), "month_start", "offense_count")
    )
    assert totals == {date(1999, 7, 1): 1, date(2023, 1, 1): 1, date(2023, 2, 1): 0}
    assert [
        path[-10:] for path in initial_partitions & set(warehouse.folders("mart_zone"))
    ] == ["2023-01-01"]

    ingest_dimensions(warehouse, warehouse.base)
    assert update_zone_mart(warehouse) is None


def test_exported_documents_match_query_results_in_order(
    spark, data_dir, sql, tmp_path
):
    summary = {
        name: tuple(metrics)
        for name, *metrics in collect_rows(
            export_dashboard(spark, data_dir, path=str(tmp_path))
        )
    }
    documents = {
        path.stem: json.loads(path.read_text(encoding="utf-8"))
        for path in tmp_path.glob("*.json")
    }
    assert len(documents) == 19 and set(summary) == set(documents)

    features = documents.pop("geo_features")["features"]
    zone_metrics = {row["zcta"]: row for row in sql.result("map_figures").to_pylist()}
    geometries = {
        row["zcta"]: row["geom"] for row in sql.result("stg_zone_geometry").to_pylist()
    }
    assert sorted(features, key=lambda feature: feature["properties"]["zcta"]) == [
        {
            "type": "Feature",
            "properties": zone_metrics[zone],
            "geometry": {"type": "MultiPolygon", "coordinates": geometries[zone]},
        }
        for zone in sorted(zone_metrics)
    ]
    assert summary["geo_features"] == (
        len(zone_metrics),
        sum(row["total"] for row in zone_metrics.values()),
    )
    assert (
        documents.pop("freshness")[0]["total_rows"]
        == sql.result("stg_offenses").num_rows
    )
    for name, items in documents.items():
        assert items == sql.result(name).to_pylist(), name
        totals = [
            item[column]
            for item in items
            for column in ("total", "total_offenses")
            if column in item
        ]
        assert summary[name] == (len(items), sum(totals) if totals else None), name


def test_geojson_export_includes_null_properties(spark, tmp_path):
    ring = [
        [0.0, 0.0],
        [1.0000000004, 0.0],
        [1.0, 1.0000000006],
        [0.0, 1.0],
        [0.0, 0.0],
    ]
    dataset = make_sample_dataset(
        offenses=[offense(neighborhood=None)],
        acs_zcta=[],
        zcta_geometry=[{"zcta": "00001", "geom": [[ring]]}],
    )
    geo_features(
        spark, append_parquet_files(tmp_path / "in", **dataset), path=str(tmp_path)
    )
    (feature,) = json.loads((tmp_path / "geo_features.json").read_text())["features"]
    assert feature["properties"] == {
        "zcta": "00001",
        "neighborhood": None,
        "total": 1,
        "population": 0,
        "rate": 0,
    }
    assert feature["geometry"]["coordinates"] == [
        [[[0, 0], [1, 0], [1, 1.000000001], [0, 1], [0, 0]]]
    ]


def test_cli_history_export_can_be_reingested(spark, tmp_path):
    landing_dir = write_landing_files(tmp_path, make_sample_dataset())
    export_dir = str(tmp_path / "again")
    root = str(tmp_path / "warehouse")
    assert main(["extend-history", "--landed", landing_dir, "--warehouse", root]) == 0
    export_args = ["--as-of", "2999-01-01", "--output", f"{export_dir}/offense_files"]
    assert main(["export-offenses", "--warehouse", root, *export_args]) == 0
    assert main(["upsert-cases", "--landed", export_dir, "--warehouse", root]) == 0
    assert sorted(
        collect_rows(
            open_warehouse(spark, export_dir, root).read("offenses"), "case_number"
        )
    ) == [("c1",), ("c3",)]


def test_cli_streams_landed_files_and_saves_query_result(spark, tmp_path):
    input_dir = append_parquet_files(tmp_path / "in", **make_sample_dataset())
    landing_dir = write_landing_files(tmp_path / "landed", make_sample_dataset())
    root = str(tmp_path / "warehouse")
    output_dir = str(tmp_path / "trend")

    assert (
        main(
            [
                "stream",
                "weather",
                "--warehouse",
                root,
                "--base",
                input_dir,
                "--landed",
                landing_dir,
            ]
        )
        == 0
    )
    assert sorted(
        collect_rows(
            read_latest_weather(open_warehouse(spark, input_dir, root)), "temp_max_c"
        )
    ) == [(20.0,), (22.0,)]
    assert (
        main(
            [
                "query",
                "trend",
                "--tables",
                input_dir,
                "--end-month",
                "2022-12",
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    assert collect_rows(spark.read.parquet(output_dir)) == [("2022-06", "June 2022", 2)]


def test_cli_refreshes_from_landed_files_and_exports_filtered_results(
    spark, tmp_path, capsys
):
    offenses = [
        offense(offense_count="4"),
        offense(neighborhood="South", open_data_lon="2.5"),
    ]
    landing_dir = write_landing_files(
        tmp_path / "landed",
        make_sample_dataset(offense_files=[offense_file(1, "2023", offenses)]),
    )
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    site_dir = tmp_path / "site"

    assert main(["refresh", *warehouse_args, "--landed", landing_dir]) == 0
    assert "vintages=['2022', '2023']" in capsys.readouterr().out
    assert (
        main(
            [
                "export",
                *warehouse_args,
                "--output",
                str(site_dir),
                "--neighborhood",
                "South",
            ]
        )
        == 0
    )
    assert json.loads((site_dir / "trend.json").read_text()) == [
        {"month": "2023-03", "month_label": "March 2023", "total": 1}
    ]
    assert [
        row["zcta"] for row in json.loads((site_dir / "demographics.json").read_text())
    ] == ["00003"]

    # Simulate the latest weather download returning an HTML error page.
    write_landing_files(
        tmp_path / "landed",
        make_sample_dataset(weather_files=[weather_file(2, "<html>")]),
    )
    assert main(["ingest-dimensions", *warehouse_args, "--landed", landing_dir]) == 1


@pytest.mark.parametrize(
    "arguments",
    [
        ["trend", "--start-month", "soon"],
        ["freshness", "--category", "Theft"],
        ["unknown"],
    ],
)
def test_cli_rejects_invalid_queries(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(["query", *arguments, "--tables", "anywhere"])
