"""Check that every query runs on empty input tables without failing or returning spurious rows."""

from blottermap.execution import run_in_parallel
from blottermap.queries.catalog import discover_queries
from blottermap.schemas import INPUT_TABLES
from tests.builders import append_parquet_files

EMPTY_INPUT_ROW_COUNTS = {
    "check_payloads": 2,
    "correlation": 1,
    "export_dashboard": 19,
    "filter_options": 2,
    "freshness": 1,
    "mart_summary": 1,
    "missing_vintages": 1,
    "month_range": 1,
    "precip_correlation": 1,
    "refresh_restart_after_stop": 14,
}


def test_every_query_runs_on_empty_tables(spark, tmp_path):
    input_dir = append_parquet_files(tmp_path, **{name: [] for name in INPUT_TABLES})
    queries = discover_queries()
    row_counts = run_in_parallel(
        spark, lambda query: len(query(spark, input_dir).collect()), queries.values()
    )
    assert (
        dict(zip(queries, row_counts))
        == dict.fromkeys(queries, 0) | EMPTY_INPUT_ROW_COUNTS
    )
