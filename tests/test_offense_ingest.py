from collections import Counter
from pathlib import Path

import pytest

from blottermap.operators.relational import join_around_hot_keys, sampled_keys
from blottermap.plans.offense_ingest import JOURNAL, ingest_offenses, upsert_cases
from blottermap.plans.offense_runs import OffenseLoadResult
from blottermap.queries.loading.loads import download_changes, ingest_requested_years
from blottermap.queries.workspace import open_warehouse
from blottermap.storage.warehouse import Warehouse
from tests.builders import (
    LOADED_AT,
    append_parquet_files,
    collect_multiset,
    day,
    offense,
    offense_file,
    get_physical_plan,
    collect_rows,
    table,
)

# Synthetic HTML error page in place of a CSV file.
ERROR_PAGE = "<html>\n<body>busy</body>\n</html>"


def make_labelled_offense(case_number, month_label):
    return offense(case_number=case_number, report_month_year=month_label)


def cases(warehouse):
    return collect_multiset(
        warehouse.reopen().read("offenses"), "case_number", "_loaded_at"
    )


def read_rejected_files(warehouse):
    return collect_rows(
        warehouse.read(JOURNAL.file_log.name).filter("reason is not null"),
        "run_at",
        "file_name",
    )


def stored(*case_numbers):
    return Counter((case, LOADED_AT) for case in case_numbers)


@pytest.fixture
def warehouse(spark, tmp_path):
    month_labels = {
        "a": "May 2022",
        "b": "May 2023",
        "c": "May 2024",
        "padded": "May 2023 ",
        "unlabelled": None,
    }
    base_dir = append_parquet_files(
        tmp_path / "base",
        offenses=[
            make_labelled_offense(case, label) for case, label in month_labels.items()
        ],
    )
    return open_warehouse(spark, base_dir, str(tmp_path / "warehouse"))


def test_runs_apply_in_order_and_invalid_file_rejects_entire_run(spark, warehouse):
    files = [
        offense_file(
            1,
            "2023",
            [
                make_labelled_offense("gone", "May 2023"),
                make_labelled_offense("stray", "May 2022"),
                make_labelled_offense("piles", None),
            ],
        ),
        offense_file(1, "2024", []),
        offense_file(2, "2022", [make_labelled_offense("never", "May 2022")]),
        offense_file(2, "2023", ERROR_PAGE),
        offense_file(
            3,
            "2023",
            [
                make_labelled_offense("new", "May 2023"),
                make_labelled_offense("piles", None),
            ],
        ),
    ]
    expected = stored("a", "padded", "unlabelled")
    expected.update(
        [("stray", day(1)), ("piles", day(1)), ("new", day(3)), ("piles", day(3))]
    )
    assert ingest_offenses(
        warehouse, table(spark, "offense_files", files)
    ) == OffenseLoadResult(["2023", "2024"], 2, 1)
    assert cases(warehouse) == expected
    assert read_rejected_files(warehouse) == [(day(2), files[3]["file_name"])]

    assert ingest_offenses(
        warehouse.reopen(), table(spark, "offense_files", files)
    ) == OffenseLoadResult([], 0, 1)
    assert cases(warehouse) == expected


def test_rejected_file_log_persists_across_later_loads(spark, warehouse):
    files = [
        offense_file(1, "2023", ERROR_PAGE),
        offense_file(2, "2023", []),
        offense_file(3, "2023", []),
    ]
    for batch in (files[:2], files[:2], files):
        ingest_offenses(warehouse, table(spark, "offense_files", batch))
        assert read_rejected_files(warehouse) == [(day(1), files[0]["file_name"])]


def test_ingest_requested_years_logs_outcome_of_each_run(spark, warehouse):
    files = [
        offense_file(1, "2023", [make_labelled_offense("new", "May 2023")] * 3),
        offense_file(1, "2024", ""),
        offense_file(1, "2021", ERROR_PAGE),
        offense_file(2, "2023", ERROR_PAGE),
        offense_file(3, "2022", []),
    ]
    append_parquet_files(Path(warehouse.base.path), offense_files=files)
    assert sorted(
        collect_rows(
            ingest_requested_years(spark, warehouse.base.path, ["2024", "2023"])
        )
    ) == [
        ("full_refresh", day(1), True, None, 0, 5, 3, 3),
        ("full_refresh", day(2), False, "2024", 1, 0, 0, 3),
        ("full_refresh", day(3), False, "2023,2024", 0, 0, 0, 3),
        ("incremental", day(1), True, None, 0, 2, 3, 6),
        ("incremental", day(2), False, "2024", 1, 0, 0, 6),
        ("incremental", day(3), False, "2023,2024", 0, 0, 0, 6),
    ]


def test_incremental_load_preserves_unaffected_partitions_and_skips_superseded_runs(
    spark, warehouse
):
    def ingest_files(*files, years=None):
        ingest_offenses(warehouse, table(spark, "offense_files", list(files)), years)

    ingest_files(
        offense_file(2, "2023", [make_labelled_offense("second", "May 2023")]),
        offense_file(2, "2024", ERROR_PAGE),
        years=["2023"],
    )
    partitions_before = set(warehouse.folders("offenses"))
    ingest_files(
        offense_file(1, "2023", [make_labelled_offense("late", "May 2023")]),
        offense_file(3, "2024", [make_labelled_offense("third", "May 2024")]),
    )
    assert cases(warehouse) == stored("a", "padded", "unlabelled") + Counter(
        [("second", day(2)), ("third", day(3))]
    )
    assert [
        path.rsplit("=")[-1]
        for path in partitions_before - set(warehouse.folders("offenses"))
    ] == ["2024"]


def test_full_refresh_loads_each_year_from_latest_valid_run(spark, warehouse, tmp_path):
    files = [
        offense_file(1, "2022", [make_labelled_offense("kept", None)] * 2),
        offense_file(1, "2023", [make_labelled_offense("superseded", "May 2023")]),
        offense_file(2, "2023", [make_labelled_offense("newest", "May 2022")]),
        offense_file(3, "2023", ERROR_PAGE),
    ]
    ingest_offenses(
        warehouse, table(spark, "offense_files", files[3:]), full_refresh=True
    )
    assert cases(warehouse) == stored("a", "b", "c", "padded", "unlabelled")
    for target in (
        warehouse,
        warehouse,
        Warehouse(spark, str(tmp_path / "first load")),
    ):
        ingest_offenses(target, table(spark, "offense_files", files), full_refresh=True)
        assert cases(target) == {("kept", day(1)): 2, ("newest", day(2)): 1}


def test_upsert_replaces_entire_cases_and_rewrites_only_affected_partitions(
    spark, warehouse
):
    first_file = offense_file(
        1,
        "2023",
        [
            make_labelled_offense("a", "May 2023"),
            make_labelled_offense("d", None),
            make_labelled_offense(" ", None),
            make_labelled_offense(None, None),
        ],
    )
    second_file = offense_file(
        2, "2023", [make_labelled_offense(" a ", "June 2023")] * 2
    )
    upsert_cases(warehouse, table(spark, "offense_files", [first_file]))
    partitions_before = set(warehouse.folders("offenses"))
    expected = stored("b", "c", "padded", "unlabelled") + Counter(
        {("d", day(1)): 1, (" a ", day(2)): 2}
    )
    for _ in range(2):
        upsert_cases(
            warehouse, table(spark, "offense_files", [first_file, second_file])
        )
        assert cases(warehouse) == expected
    assert [
        path.rsplit("=")[-1]
        for path in partitions_before - set(warehouse.folders("offenses"))
    ] == ["2023"]
    assert warehouse.read("caseless_records").count() == 2


def test_initial_upsert_joins_only_rows_that_could_be_replaced(
    spark, tmp_path, monkeypatch
):
    left_join_rows, plans = Counter(), []

    def join_spy(df, lookup, keys, how="left"):
        joined_df = join_around_hot_keys(df, lookup, keys, how)
        plans.append(get_physical_plan(joined_df))
        if how == "left":
            left_join_rows.update(collect_rows(df, "case_number", "_loaded_at"))
        return joined_df

    monkeypatch.setattr("blottermap.operators.changes.join_around_hot_keys", join_spy)
    existing_rows = [
        make_labelled_offense("a", "May 2023"),
        make_labelled_offense("b", None),
        make_labelled_offense("c", "May 2023"),
        make_labelled_offense("far", "May 2020"),
    ]
    warehouse = open_warehouse(
        spark,
        append_parquet_files(tmp_path / "base", offenses=existing_rows),
        str(tmp_path / "warehouse"),
    )
    first_file = offense_file(
        1,
        "2023",
        [
            make_labelled_offense("a", "May 2023"),
            make_labelled_offense("b", "May 2023"),
        ],
    )
    second_file = offense_file(
        2,
        "2023",
        [
            make_labelled_offense("b", "June 2023"),
            make_labelled_offense(" ", "June 2023"),
        ],
    )
    upsert_cases(warehouse, table(spark, "offense_files", [first_file, second_file]))
    assert cases(warehouse) == stored("c", "far") + Counter(
        [("a", day(1)), ("b", day(2))]
    )
    assert left_join_rows == stored("a", "b", "c") + Counter(
        [("a", day(1)), ("b", day(1))]
    )
    assert not any("Broadcast" in plan for plan in plans)


def test_upsert_samples_case_keys_once(spark, warehouse, sampled_plans):
    files = [
        offense_file(run, "2023", [make_labelled_offense("a", "May 2023")])
        for run in (1, 2)
    ]
    upsert_cases(warehouse, table(spark, "offense_files", files))
    assert cases(warehouse) == stored("b", "c", "padded", "unlabelled") + Counter(
        [("a", day(2))]
    )
    assert len(sampled_plans) == 1


def test_upsert_avoids_shuffling_hot_and_null_case_keys(
    spark, tmp_path, monkeypatch, written_plans
):
    key_profiles = []

    def sampled_keys_spy(df, keys):
        key_profiles.append(sampled_keys(df, keys, hot_key_rows=10))
        return key_profiles[-1]

    monkeypatch.setattr("blottermap.operators.changes.sampled_keys", sampled_keys_spy)
    existing_rows = [
        make_labelled_offense(case, "May 2023")
        for case in ["hot", "kept", None, " "] * 10 + ["a"]
    ]
    warehouse = open_warehouse(
        spark,
        append_parquet_files(tmp_path / "base", offenses=existing_rows),
        str(tmp_path / "warehouse"),
    )
    first_file = offense_file(
        1,
        "2023",
        [
            make_labelled_offense(case, None)
            for case in ["bulk"] * 10 + ["hot", "a", None]
        ],
    )
    second_file = offense_file(
        2, "2023", [make_labelled_offense(case, None) for case in [" hot", " hot", ""]]
    )
    upsert_cases(warehouse, table(spark, "offense_files", [first_file, second_file]))
    expected_upserts = Counter(
        {("bulk", day(1)): 10, ("a", day(1)): 1, (" hot", day(2)): 2}
    )
    assert cases(warehouse) == stored(*["kept", None, " "] * 10) + expected_upserts
    assert warehouse.read("caseless_records").count() == 2
    assert [len(profile.hot_hashes) for profile in key_profiles] == [4]
    assert any("BroadcastHashJoin [_case" in plan for plan in written_plans)


def test_change_detection_ignores_row_order_but_detects_duplicates_and_null_vs_empty(
    spark, tmp_path
):
    unchanged_rows = [
        offense(case_number="same"),
        offense(case_number="same", address=None),
    ]
    existing_rows = [
        *unchanged_rows,
        offense(case_number="twice"),
        offense(case_number="blank", address=None),
        offense(case_number="out"),
    ]
    incoming_rows = [
        *unchanged_rows[::-1],
        *[offense(case_number="twice")] * 2,
        offense(case_number="blank", address=""),
        offense(case_number=" in"),
    ]
    ignored_rows = [
        make_labelled_offense("other year", "May 2022"),
        offense(case_number=" "),
    ]
    base_dir = append_parquet_files(
        tmp_path,
        offenses=existing_rows + ignored_rows,
        offense_files=[offense_file(1, "2023", incoming_rows)],
    )
    assert sorted(collect_rows(download_changes(spark, base_dir))) == [
        ("blank", "corrected", 1, 1),
        ("in", "added", 0, 1),
        ("out", "withdrawn", 1, 0),
        ("twice", "corrected", 1, 2),
    ]
