from datetime import timedelta

import pytest

from blottermap.plans.history import HISTORY, extend_history, offenses_as_of
from blottermap.queries.workspace import open_warehouse
from tests.builders import (
    append_parquet_files,
    collect_multiset,
    day,
    offense,
    offense_file,
    collect_rows,
    table,
)


def record(case_number: str, month_label: str | None = "May 2023") -> dict:
    return offense(case_number=case_number, report_month_year=month_label)


STORED_RECORDS = [
    record("same"),
    record("doubled"),
    record("returns", " May 2023 "),
    record("old", "May 2022"),
]
RUNS = [
    offense_file(
        1,
        "2023",
        [
            record("same"),
            record("doubled"),
            record("doubled"),
            record("unlabelled", None),
        ],
    ),
    # Synthetic HTML error page in place of a CSV file.
    offense_file(2, "2022", "<html>\n</html>"),
    offense_file(3, "2023", [record("same"), record("returns", " May 2023 ")]),
    offense_file(4, "2023", [record("returns", " May 2023 "), record("same")]),
]


@pytest.mark.parametrize(
    "deliveries",
    [[RUNS, RUNS], [RUNS[:2], RUNS[2:], RUNS[:1]]],
    ids=["at once", "in turn"],
)
def test_validity_intervals_reflect_valid_runs_regardless_of_batching(
    spark, tmp_path, deliveries
):
    warehouse = open_warehouse(
        spark, append_parquet_files(tmp_path, offenses=STORED_RECORDS)
    )
    for files in deliveries:
        extend_history(warehouse, table(spark, "offense_files", files))
    assert collect_multiset(
        warehouse.read(HISTORY.name), "case_number", "copies", "valid_from", "valid_to"
    ) == {
        ("same", 1, None, None): 1,
        ("old", 1, None, None): 1,
        ("doubled", 1, None, day(1)): 1,
        ("doubled", 2, day(1), day(3)): 1,
        ("returns", 1, None, day(1)): 1,
        ("returns", 1, day(3), None): 1,
        ("unlabelled", 1, day(1), None): 1,
    }
    before, after = (
        collect_rows(offenses_as_of(warehouse, day(1) - timedelta(n)), "case_number")
        for n in (1, 0)
    )
    assert sorted(case for (case,) in before) == ["doubled", "old", "returns", "same"]
    assert sorted(case for (case,) in after) == [
        "doubled",
        "doubled",
        "old",
        "same",
        "unlabelled",
    ]
