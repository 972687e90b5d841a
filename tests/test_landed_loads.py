"""Tests for ingestion from the landing zone. All files are synthetic, and some are intentionally malformed."""

from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from blottermap.plans.dimension_ingest import ingest_dimensions
from blottermap.plans.offense_ingest import JOURNAL, ingest_offenses, upsert_cases
from blottermap.plans.offense_runs import OffenseLoadResult
from blottermap.queries.loading import scans
from blottermap.queries.workspace import open_warehouse
from blottermap.schemas import OFFENSE_FIELDS
from blottermap.sources.checks import DownloadValidationError
from blottermap.sources.landed import LandingZone
from blottermap.sources.offense_csv import scan_offense_csv, load_file_bodies
from blottermap.storage.scratch import checkpoint
from blottermap.storage.yearly_csv import write_yearly_files
from blottermap.streaming.records import log_offense_files
from tests.builders import (
    append_parquet_files,
    collect_multiset,
    write_landing_files,
    offense,
    offense_file,
    collect_rows,
    make_sample_dataset,
    table,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    """Return a warehouse seeded with case c1 in 2023 and case c2 in 2022."""
    return open_warehouse(
        spark,
        append_parquet_files(tmp_path / "base", **make_sample_dataset()),
        str(tmp_path / "warehouse"),
    )


@pytest.fixture
def land(spark, tmp_path):
    """Return a helper that writes an offense file to the landing zone and lists all offense files there.

    The file has one record per case number, or is zero bytes if none are given.
    """

    def write_file(file_name: str, *case_numbers: str):
        path = tmp_path / "landed" / "offense_files" / file_name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(
            offense_file(1, "", [offense(case_number=case) for case in case_numbers])[
                "body"
            ]
            if case_numbers
            else ""
        )
        return LandingZone(spark, str(tmp_path / "landed")).read("offense_files")

    return write_file


def cases(warehouse) -> list[str]:
    return sorted(
        case
        for (case,) in collect_rows(warehouse.reopen().read("offenses"), "case_number")
    )


def test_empty_file_clears_its_year_and_skipped_file_is_logged(
    spark, warehouse, land, tmp_path, caplog
):
    land("offenses_2022_20260101.csv")
    land("offenses_2024_20260101.csv.part", "unfinished")
    files_df = land("OFFENSES [2023] 20260101.CSV", "new")
    assert ingest_offenses(warehouse, files_df) == OffenseLoadResult(
        ["2022", "2023"], 1, 0
    )
    assert cases(warehouse) == ["new"]
    assert "offenses_2024_20260101.csv.part" in caplog.text
    validation_df = scans.check_offense_files(spark, str(tmp_path / "landed"))
    assert sorted(collect_rows(validation_df, "file_year", "ok", "record_count")) == [
        ("2022", True, 0),
        ("2023", True, 1),
    ]


def test_load_fails_when_latest_weather_file_is_empty(spark, warehouse, tmp_path):
    landing_zone = LandingZone(
        spark, write_landing_files(tmp_path / "landed", make_sample_dataset())
    )
    (tmp_path / "landed" / "weather_files" / "weather_29990101.json").touch()
    with pytest.raises(DownloadValidationError, match="weather_29990101.json"):
        ingest_dimensions(warehouse, landing_zone)
    assert warehouse.reopen().version == 0


def test_late_arriving_file_is_loaded_once_and_modified_file_is_rejected(
    warehouse, land
):
    ingest_offenses(warehouse, land("offenses_2023_20260101_1.csv", "early"))
    files_df = land("offenses_2023_20260101_2.csv", "late")
    assert [ingest_offenses(warehouse, files_df) for _ in range(2)] == [
        OffenseLoadResult([], 1, 0),
        OffenseLoadResult([], 0, 0),
    ]
    assert cases(warehouse) == ["c2", "early", "late"]

    assert ingest_offenses(
        warehouse, land("offenses_2023_20260101_2.csv", "late", "later")
    ) == OffenseLoadResult([], 0, 1)
    assert cases(warehouse) == ["c2", "early", "late"]
    rejected_files = collect_rows(
        warehouse.read(JOURNAL.file_log.name).filter("reason is not null"),
        "file_name",
        "reason",
    )
    assert rejected_files == [
        ("offenses_2023_20260101_2.csv", "it changed after it was loaded")
    ]


def test_upsert_rejects_and_logs_late_arriving_file(warehouse, land, caplog):
    upsert_cases(warehouse, land("offenses_2023_20260101_1.csv", "early"))
    assert upsert_cases(
        warehouse, land("offenses_2023_20260101_2.csv", "late")
    ) == OffenseLoadResult([], 0, 1)
    assert (
        cases(warehouse) == ["c1", "c2", "early"]
        and "20260101_2.csv: it landed after" in caplog.text
    )


@pytest.mark.parametrize("full_refresh", [False, True])
def test_load_fails_until_every_requested_year_has_a_file(
    warehouse, land, full_refresh
):
    with pytest.raises(DownloadValidationError, match="no file for 2022"):
        ingest_offenses(
            warehouse,
            land("offenses_2023_20260101.csv", "new"),
            ["2022", "2023"],
            full_refresh,
        )
    assert cases(warehouse) == ["c1", "c2"]
    ingest_offenses(
        warehouse, land("offenses_2022_20260101.csv"), ["2022", "2023"], full_refresh
    )
    assert cases(warehouse) == ["new"]
    run_log_df = warehouse.read(JOURNAL.run_log.name).orderBy("judged_at")
    assert collect_rows(run_log_df, "loaded", "missing_years") == [
        (False, "2022"),
        (True, None),
    ]


def test_landing_zone_stream_ingests_files_without_loading_full_bodies(
    spark, warehouse, land, tmp_path
):
    land("offenses_2023_20260101.csv", "a", "b")
    (tmp_path / "landed" / "offense_files" / "offenses_2022_20260101.csv").write_text(
        "<html>\n</html>"
    )
    files_df = LandingZone(spark, str(tmp_path / "landed")).stream("offense_files")
    log_offense_files(files_df, warehouse).awaitTermination()
    assert "body" not in files_df.columns and warehouse.read("offense_log").count() == 2
    assert collect_rows(warehouse.read("quarantined_offense_files"), "file_year") == [
        ("2022",)
    ]


def test_yearly_files_round_trip(spark, tmp_path):
    values = [None, "", " padded ", 'a,"b"', "two\r\nlines\r", "\\", "\U0001f6b2"]
    offenses = [dict.fromkeys(OFFENSE_FIELDS, value) for value in values] + [
        offense(report_month_year="May 2024 ")
    ] * 2
    run_at = datetime(2026, 7, 1, tzinfo=UTC)
    file_names = write_yearly_files(
        table(spark, "offenses", offenses), str(tmp_path / "offense_files"), run_at
    )
    assert file_names == [
        "offenses_2022_20260701T000000.csv",
        "offenses_2024_20260701T000000.csv",
    ]
    scanned_rows = collect_multiset(
        scans.scan_offense_csv(spark, str(tmp_path)), *OFFENSE_FIELDS, "_loaded_at"
    )
    assert scanned_rows == Counter(
        (*(row[field] for field in OFFENSE_FIELDS), run_at) for row in offenses
    )


def test_yearly_files_are_written_with_single_header_and_no_sort(
    spark, tmp_path, written_plans
):
    offenses_df = table(
        spark,
        "offenses",
        [offense(report_month_year=f"May {2010 + i % 12}") for i in range(120)],
    )
    file_names = write_yearly_files(
        offenses_df, str(tmp_path), datetime(2026, 7, 1, tzinfo=UTC)
    )
    assert written_plans and not any("Sort" in plan for plan in written_plans)
    for year, file_name in zip(range(2010, 2022), file_names, strict=True):
        header, *records = (tmp_path / file_name).read_text().splitlines()
        assert file_name.startswith(f"offenses_{year}_") and header == ",".join(
            OFFENSE_FIELDS
        )
        assert [record[-4:] for record in records] == [str(year)] * 10
    assert (
        write_yearly_files(
            offenses_df.limit(0), str(tmp_path), datetime(2026, 7, 2, tzinfo=UTC)
        )
        == []
    )


def test_large_file_is_split_across_tasks(spark, land, monkeypatch):
    case_numbers = [f"case {i}" + "\nmore" * (i % 13) for i in range(600)]
    files_df = land("offenses_2023_20260101.csv", *case_numbers)
    num_tasks = spark.sparkContext.defaultParallelism + 30
    file_size = files_df.first().bytes
    monkeypatch.setattr("blottermap.sources.large_csv.LINES_PER_SPLIT", 5)
    monkeypatch.setattr(
        "blottermap.sources.large_csv.BYTES_PER_TASK", file_size // num_tasks
    )
    assert (
        load_file_bodies(files_df).select(F.spark_partition_id()).distinct().count()
        >= num_tasks - 10
    )
    records_df, rejected_df = scan_offense_csv(files_df)
    assert (
        collect_multiset(records_df, "case_number")
        == Counter((case,) for case in case_numbers)
        and rejected_df.isEmpty()
    )


def test_load_scans_files_once(warehouse, land, monkeypatch):
    plans = []

    def checkpoint_spy(df):
        checkpointed_df = checkpoint(df)
        plans.append(
            df._jdf.queryExecution().executedPlan().finalPhysicalPlan().toString()
        )
        return checkpointed_df

    monkeypatch.setattr("blottermap.sources.large_csv.checkpoint", checkpoint_spy)
    monkeypatch.setattr("blottermap.sources.large_csv.LINES_PER_SPLIT", 2)
    case_numbers = [None, "", "twice", "twice", 'over\n\n"four"\nlines', "last"]
    land("offenses_2022_20260101.csv")
    ingest_offenses(warehouse, land("offenses_2023_20260101.csv", *case_numbers))
    assert collect_multiset(warehouse.read("offenses"), "case_number") == Counter(
        (case,) for case in case_numbers
    )
    assert sum(plan.count("FileScan text") for plan in plans) == 1
