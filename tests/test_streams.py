"""Check that streams restarted between incremental inputs produce the same result as a single batch run."""

import os
import random
import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from blottermap.operators.staging import stage_offenses
from blottermap.queries.loading.scans import scan_offense_csv
from blottermap.queries.streams import catch_up
from blottermap.queries.workspace import open_warehouse
from blottermap.schemas import INPUT_TABLES
from blottermap.storage.warehouse import Warehouse
from blottermap.streaming import episodes
from tests.builders import (
    append_parquet_files,
    make_df,
    offense,
    get_physical_plan,
    collect_rows,
)
from tests.comparison import DuckDbReference, assert_same_rows

SOURCES = {
    "stream_neighborhood_mart": "offenses",
    "stream_zone_daily": "offenses",
    "stream_rolling_totals": "offenses",
    "stream_distinct_offenses": "offenses",
    "stream_address_episodes": "offenses",
    "stream_weather_upsert": "weather_files",
}


def run_with_crash_recovery(
    spark, query, source_table, source_dir, work_dir, monkeypatch
):
    """Run the query on the source table split randomly into two batches, with a crash in between.

    The first batch commits to the warehouse, then fails before Spark records the commit in its checkpoint.
    """
    tables = {
        name: pq.read_table(f"{source_dir}/{name}.parquet") for name in INPUT_TABLES
    }
    source_rows = tables.pop(source_table)
    for name, static_table in tables.items():
        pq.write_table(static_table, work_dir / f"{name}.parquet")
    shuffled_indices = random.Random(5).sample(
        range(source_rows.num_rows), source_rows.num_rows
    )
    (work_dir / f"{source_table}.parquet").mkdir()
    warehouse_dir = str(work_dir / "warehouse")
    original_commit = Warehouse.commit

    def commit_and_crash(warehouse, changes, marks=None):
        original_commit(warehouse, changes, marks)
        if marks:
            raise RuntimeError("made to crash")

    pq.write_table(
        source_rows.take(shuffled_indices[::2]),
        work_dir / f"{source_table}.parquet" / "first.parquet",
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made to crash"
    ):
        patch.setattr(Warehouse, "commit", commit_and_crash)
        query(spark, str(work_dir), warehouse_dir)
    pq.write_table(
        source_rows.take(shuffled_indices[1::2]),
        work_dir / f"{source_table}.parquet" / "second.parquet",
    )
    return query(spark, str(work_dir), warehouse_dir)


@pytest.mark.parametrize("name", SOURCES)
def test_stream_matches_batch_reference_after_crash_recovery(
    spark, small_dir, tmp_path, monkeypatch, name
):
    result_df = run_with_crash_recovery(
        spark, getattr(catch_up, name), SOURCES[name], small_dir, tmp_path, monkeypatch
    )
    assert_same_rows(result_df.toArrow(), DuckDbReference(small_dir).result(name))


def test_each_offense_file_is_ingested_or_quarantined_exactly_once(
    spark, small_dir, tmp_path, monkeypatch
):
    ingested_df = run_with_crash_recovery(
        spark,
        catch_up.stream_offense_files,
        "offense_files",
        small_dir,
        tmp_path,
        monkeypatch,
    )
    batch_df = stage_offenses(scan_offense_csv(spark, small_dir), keep=("file_name",))
    assert_same_rows(ingested_df.toArrow(), batch_df.drop("event_date").toArrow())
    quarantined_df = open_warehouse(spark, small_dir, str(tmp_path / "warehouse")).read(
        "quarantined_offense_files"
    )
    invalid_files = [
        (file["file_name"],)
        for file in DuckDbReference(small_dir).result("check_offense_files").to_pylist()
        if not file["ok"]
    ]
    assert invalid_files and sorted(
        collect_rows(quarantined_df, "file_name")
    ) == sorted(invalid_files)


def test_late_arriving_row_merges_two_episodes(spark, tmp_path):
    def ingest_and_collect_episodes(*days):
        input_dir = append_parquet_files(
            tmp_path, offenses=[offense(occur_date=f"3/{day}/2023") for day in days]
        )
        episodes_df = catch_up.stream_address_episodes(
            spark, input_dir, str(tmp_path / "warehouse")
        )
        return sorted(collect_rows(episodes_df, "first_date", "last_date", "row_count"))

    def march(day):
        return date(2023, 3, day)

    assert ingest_and_collect_episodes(1, 1, 15, 23) == [
        (march(1), march(1), 2),
        (march(15), march(15), 1),
        (march(23), march(23), 1),
    ]
    assert ingest_and_collect_episodes(8) == [
        (march(1), march(15), 4),
        (march(23), march(23), 1),
    ]


@pytest.mark.parametrize(
    ("name", "table_name"),
    [
        ("stream_address_episodes", "address_episode_log"),
        ("stream_distinct_offenses", "distinct_offenses"),
    ],
)
def test_small_batch_appends_without_rewriting_existing_data(
    spark, tmp_path, name, table_name
):
    warehouse_dir = str(tmp_path / "warehouse")
    input_dir = append_parquet_files(
        tmp_path, offenses=[offense(address=str(number)) for number in range(2_000)]
    )
    getattr(catch_up, name)(spark, input_dir, warehouse_dir)
    initial_folders = Warehouse(spark, warehouse_dir).folders(table_name)
    append_parquet_files(
        tmp_path,
        offenses=[
            offense(address=str(number), occur_date="3/7/2023") for number in range(30)
        ],
    )
    getattr(catch_up, name)(spark, input_dir, warehouse_dir)
    *existing_folders, appended_folder = Warehouse(spark, warehouse_dir).folders(
        table_name
    )
    assert (
        existing_folders == initial_folders
        and 30
        <= Warehouse(spark, warehouse_dir)
        .read_folders(table_name, [appended_folder])
        .count()
        <= 60
    )


@pytest.mark.parametrize("max_listed", [0, episodes.MAX_LISTED_ADDRESSES])
def test_episode_log_is_filtered_to_batch_addresses_before_shuffle(
    spark, tmp_path, monkeypatch, max_listed
):
    monkeypatch.setattr(episodes, "MAX_LISTED_ADDRESSES", max_listed)
    warehouse_dir = str(tmp_path / "warehouse")
    for day in (1, 3):
        input_dir = append_parquet_files(
            tmp_path, offenses=[offense(occur_date=f"3/{day}/2023")]
        )
        catch_up.stream_address_episodes(spark, input_dir, warehouse_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    episodes.compact_episodes(warehouse)
    episode_log_df = warehouse.read(episodes.EPISODE_LOG.name)
    assert collect_rows(episode_log_df, "row_count") == [(2,)]

    events_df = make_df(
        spark,
        "address string, event_date date, offense_count int",
        [("1 MAIN ST", date(2023, 3, 9), 1)],
    )
    changelog_df = episodes.compute_changelog(episode_log_df, events_df)
    assert re.search(
        r"PushedFilters: .*EqualTo\(address|BroadcastHashJoin .*LeftSemi",
        get_physical_plan(changelog_df),
    )
    assert sorted(collect_rows(changelog_df, "row_count")) == [(-2,), (3,)]


def test_new_file_with_old_modification_time_is_ingested(spark, tmp_path):
    input_dir = append_parquet_files(tmp_path, offenses=[offense()])
    warehouse_dir = str(tmp_path / "warehouse")
    catch_up.stream_distinct_offenses(spark, input_dir, warehouse_dir)
    append_parquet_files(tmp_path, offenses=[offense(), offense(address="")])
    os.utime(tmp_path / "offenses.parquet" / "part-1.parquet", (0, 1_000_000_000))
    assert (
        catch_up.stream_distinct_offenses(spark, input_dir, warehouse_dir).count() == 2
    )


def test_stream_without_input_returns_empty_table(spark, tmp_path):
    (tmp_path / "offenses.parquet").mkdir()
    totals_df = catch_up.stream_rolling_totals(spark, str(tmp_path))
    assert totals_df.isEmpty() and totals_df.columns == [
        "neighborhood",
        "window_start",
        "window_end",
        "row_count",
        "total",
    ]
