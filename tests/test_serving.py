import pyarrow.parquet as pq
import pytest

from blottermap.cli import main
from blottermap.execution import run_in_parallel
from blottermap.operators.filters import Filters
from blottermap.plans import serving
from blottermap.plans.dimension_ingest import ingest_dimensions
from blottermap.plans.models import Models, MartsNotBuiltError
from blottermap.queries.catalog import discover_queries
from blottermap.queries.dashboard.bulk import serve_from_marts
from blottermap.queries.workspace import open_warehouse
from blottermap.schemas import RAW_TABLES
from blottermap.storage.warehouse import Warehouse
from tests.builders import (
    append_parquet_files,
    offense,
    get_physical_plan,
    collect_rows,
    make_sample_dataset,
)
from tests.comparison import DuckDbReference, assert_same_rows

REQUESTS = [
    Filters(),
    Filters("2023-02", "2025-01", category="Theft"),
    Filters(neighborhood="nowhere"),
]
MEASURES = (
    "total",
    "total_offenses",
    "avg_total",
    "avg_offenses",
    "r_temp",
    "r_precip",
)


@pytest.fixture(scope="module")
def served(spark, small_dir, tmp_path_factory):
    """Serve each request twice and return the chart summaries and the warehouse built for them."""
    base_dir = tmp_path_factory.mktemp("served")
    for name in RAW_TABLES:
        pq.write_table(
            pq.read_table(f"{small_dir}/{name}.parquet"), base_dir / f"{name}.parquet"
        )
    filter_sets = [
        {"filter_id": filter_id, **vars(filters)}
        for filter_id, filters in enumerate(REQUESTS * 2)
    ]
    append_parquet_files(
        base_dir, filter_sets=[*filter_sets, {"filter_id": -1, "start_month": "soon"}]
    )
    summaries = collect_rows(
        serve_from_marts(spark, str(base_dir), str(base_dir / "warehouse"))
    )
    return {row[:2]: row[2:] for row in summaries}, Warehouse(
        spark, str(base_dir / "warehouse")
    )


@pytest.mark.parametrize("number", range(len(REQUESTS)))
def test_bulk_summaries_match_individual_query_results(spark, served, number):
    summaries, warehouse = served
    charts = sorted({chart for _, chart in summaries})
    assert len(charts) == 16 and len(summaries) == 16 * 2 * len(REQUESTS)
    results = serving.run_all_dashboard_queries(warehouse, REQUESTS[number])
    for chart, rows in zip(
        charts, run_in_parallel(spark, lambda chart: results[chart].toArrow(), charts)
    ):
        values = (
            rows[next(name for name in MEASURES if name in rows.column_names)]
            .drop_null()
            .to_pylist()
        )
        expected = pytest.approx((rows.num_rows, sum(values) if values else None))
        assert (
            summaries[number, chart]
            == summaries[number + len(REQUESTS), chart]
            == expected
        ), chart


@pytest.mark.parametrize("chart", ["trend", "demographics"])
def test_dashboard_query_prunes_mart_partitions_by_month(served, chart):
    result_df = serving.run_dashboard_query(
        served[1], chart, Filters("2024-03", "2024-04")
    )
    assert "/offenses" not in " ".join(result_df.inputFiles())
    assert (
        "2024-03-01"
        in get_physical_plan(result_df)
        .partition("PartitionFilters")[2]
        .partition("]")[0]
    )


@pytest.mark.parametrize(
    "name",
    ["trend_kpis", "by_hour", "poverty_vs_rate", "agg_pearson", "zone_year_rates"],
)
def test_catalog_queries_accept_built_warehouse_as_input_dir(
    spark, small_dir, served, name
):
    result_df = discover_queries()[name](spark, served[1].folder.path)
    assert_same_rows(result_df.toArrow(), DuckDbReference(small_dir).result(name))


def test_queries_fail_when_marts_are_not_built(spark, tmp_path, monkeypatch):
    with pytest.raises(MartsNotBuiltError, match="run build-marts first"):
        serving.run_dashboard_query(Warehouse(spark, str(tmp_path)), "trend")
    monkeypatch.setattr("blottermap.cli.build_session", lambda master: spark)
    assert main(["query", "trend", "--warehouse", str(tmp_path)]) == 1


def test_ingested_boundaries_are_persisted_as_grid_for_downstream_jobs(spark, tmp_path):
    offenses = [offense(open_data_lon=lon) for lon in ("0.5", "2", "2.5", "4")]
    warehouse = open_warehouse(
        spark, append_parquet_files(tmp_path, **make_sample_dataset(offenses=offenses))
    )
    ingest_dimensions(warehouse, warehouse.base, full_refresh=True)
    zoned_df = Models(warehouse.reopen()).zoned_offenses
    assert dict(collect_rows(zoned_df, "open_data_lon", "zcta")) == {
        0.5: "00001",
        2: "00002",
        2.5: "00003",
        4: None,
    }
    assert "zone_grid_borders" in " ".join(
        zoned_df.inputFiles()
    ) and "geom" not in get_physical_plan(zoned_df)
