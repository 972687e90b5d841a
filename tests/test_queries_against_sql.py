"""Compare every query that has a SQL file against DuckDB, using the small dataset plus edge-case rows."""

from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from blottermap.queries.catalog import discover_queries, build_validation_sql, sql_files
from blottermap.schemas import INPUT_TABLES, OFFENSE_FIELDS
from tests.builders import (
    make_arrow_table,
    offense_file,
    get_physical_plan,
    weather_file,
)
from tests.comparison import DuckDbReference, assert_same_rows

QUERIES_WITH_SQL = sorted(set(discover_queries()) & set(sql_files()))
ORDERED_QUERIES = {
    "by_category",
    "by_hour",
    "category_by_year",
    "correlation_points",
    "demographics",
    "filter_options",
    "heatmap",
    "list_categories",
    "list_neighborhoods",
    "precip_buckets",
    "precip_by_category",
    "precip_points",
    "seasonality",
    "top_neighborhoods",
    "trend",
    "trend_kpis",
    "weather_monthly",
}

# Synthetic boundary and malformed values.
EDGE_CASE_VALUES = {
    "offense_count": ["0", "2147483647", "2147483648", "1\n", "\u0661"],
    "occur_date": [
        "2/29/2023",
        "2/29/2024",
        "12/31/9999",
        "1/1/0001",
        "1/1/0000",
        "12/31/2021",
    ],
    "occur_time": ["2359", "24:00", "0:00", "1:2"],
    "open_data_lat": ["-0.0", "90", "-90", "9" * 30],
    "open_data_lon": ["-0", "180", "-180"],
    "neighborhood": ["\U0001f3e0", "\uffee", "\t", "all"],
    "offense_category": ["%", "'", "THEFT"],
    "report_month_year": [
        "mAy   2023",
        "May 0000",
        "May\t2023",
        "Sept 2023",
        "2025",
        "March 2025 ",
    ],
}


def make_edge_case_rows(base_offense: dict) -> dict[str, list[dict]]:
    """Build two copies of each edge-case variant of an offense, plus related source files and filter sets."""
    offenses = [
        base_offense | {name: blank}
        for name, blank in product(OFFENSE_FIELDS, [None, "", "  "])
    ]
    offenses += [
        base_offense | {name: value}
        for name, values in EDGE_CASE_VALUES.items()
        for value in values
    ]
    offenses = 2 * [*offenses, dict.fromkeys(OFFENSE_FIELDS)]
    months = [
        None,
        "",
        "0001-01",
        "2021-12",
        "2023-05",
        "9999-12",
        "2023-5",
        "2023-05\n",
    ]
    filters = [
        {"start_month": start, "end_month": end}
        for start, end in product(months, repeat=2)
    ]
    filters += [
        {"neighborhood": name, "category": category}
        for name, category in product([None, "all", " "], [None, "%"])
    ]
    return {
        "offenses": offenses,
        "offense_files": [
            offense_file(1, "2024", offenses),
            offense_file(1, "2023", ""),
            offense_file(2, "2022", "h\n\n"),
        ],
        "weather_files": [
            weather_file(1, {"2030-01-01": (None, 1.5), "2030-02-30": (1.0, 1.0)})
        ],
        "filter_sets": [
            {"filter_id": -i, **filter_set}
            for i, filter_set in enumerate(filters, start=1)
        ],
    }


@pytest.fixture(scope="module")
def odd_dir(small_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("odd")
    tables = {
        name: pq.read_table(f"{small_dir}/{name}.parquet") for name in INPUT_TABLES
    }
    base_offense = tables["offenses"].drop_null().slice(0, 1).to_pylist()[0]
    for name, rows in make_edge_case_rows(base_offense).items():
        tables[name] = pa.concat_tables(
            [tables[name], make_arrow_table(name, rows).cast(tables[name].schema)]
        )
    for name, rows in tables.items():
        pq.write_table(rows, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def expected(odd_dir):
    return DuckDbReference(odd_dir)


@pytest.fixture(scope="module")
def outcomes(spark, odd_dir, request):
    """Yield futures for each selected query's rows and final plan. Queries run concurrently, as each uses few cores."""

    def run_query(name: str) -> tuple[pa.Table, str]:
        result_df = discover_queries()[name](spark, odd_dir)
        return result_df.toArrow(), get_physical_plan(result_df)

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", ["stg_weather", "demographics"])
def test_validation_sql_is_self_contained(name, odd_dir, expected):
    assert_same_rows(
        DuckDbReference(odd_dir).query(build_validation_sql(name), uses=[]),
        expected.result(name),
    )
