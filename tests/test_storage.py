import json
import logging
from collections import Counter
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from blottermap.storage import scratch
from blottermap.storage.documents import (
    to_feature_collection,
    to_json_array,
    write_documents,
)
from blottermap.storage.warehouse import ConcurrentWriteError, Table, Warehouse
from tests.builders import (
    collect_multiset,
    day,
    make_df,
    get_physical_plan,
    collect_rows,
)

MONTHS = Table("months", "month")
PLAIN = Table("plain")
JANUARY = date(2023, 1, 1)
FEBRUARY = date(2023, 2, 1)


def monthly(spark, *rows):
    return make_df(spark, "month date, value int", rows)


@pytest.fixture
def warehouse(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.commit(
        [MONTHS.replace(monthly(spark, (JANUARY, 1), (FEBRUARY, 2), (None, 3)))],
        marks={"step": 1},
    )
    return warehouse


def test_replace_partitions_preserves_other_partitions_and_old_snapshots(
    spark, warehouse
):
    old_snapshot = warehouse.reopen()
    warehouse.commit(
        [MONTHS.replace_partitions([FEBRUARY, None], monthly(spark, (FEBRUARY, 4)))]
    )
    assert collect_multiset(warehouse.reopen().read("months")) == Counter(
        [(JANUARY, 1), (FEBRUARY, 4)]
    )
    assert old_snapshot.read("months").count() == 3
    superseded = set(old_snapshot.folders("months")) - set(warehouse.folders("months"))
    assert len(superseded) == 2
    assert set(warehouse.unreferenced_folders()) == {
        warehouse.folder.path_of(f"months/{name}") for name in superseded
    }


def test_failed_write_aborts_entire_commit(spark, warehouse):
    failing_df = spark.range(1).select(
        F.raise_error("made to fail").cast("int").alias("value")
    )
    with pytest.raises(PySparkException, match="made to fail"):
        warehouse.commit(
            [MONTHS.replace(monthly(spark, (JANUARY, 9))), PLAIN.replace(failing_df)],
            marks={"step": 2},
        )
    reader = warehouse.reopen()
    assert (reader.read("months").count(), reader.marks, reader.has("plain")) == (
        3,
        {"step": 1},
        False,
    )


def test_concurrent_writers_conflict_only_on_same_table(spark, warehouse):
    same_table_writer = warehouse.reopen()
    other_table_writer = warehouse.reopen()
    warehouse.commit([MONTHS.append(monthly(spark, (JANUARY, 5)))])
    with pytest.raises(ConcurrentWriteError):
        same_table_writer.commit([MONTHS.append(monthly(spark, (JANUARY, 6)))])
    other_table_writer.commit([PLAIN.replace(monthly(spark))])
    reader = warehouse.reopen()
    assert (reader.read("months").count(), reader.read("plain").count()) == (4, 0)


def test_month_filters_prune_partitions(warehouse):
    february_df = warehouse.read("months").filter(F.col("month") >= FEBRUARY)
    assert collect_rows(february_df) == [(FEBRUARY, 2)]
    assert "PartitionFilters: [isnotnull(month" in get_physical_plan(february_df)


def test_scratch_tables_use_session_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(scratch.CHECKPOINT_DIR_KEY, str(tmp_path))
    assert scratch.write_scratch_table(session.range(3), "numbers").count() == 3
    assert len(list(tmp_path.glob("numbers-*"))) == 1


def test_report_writes_rejected_rows_and_logs_warning(spark, caplog):
    with caplog.at_level(logging.WARNING):
        path = scratch.report(
            make_df(spark, "file_name string", [("a.csv",)]), "bad-files"
        )
    assert collect_rows(spark.read.json(path)) == [("a.csv",)]
    assert path in caplog.text


def test_write_documents_preserves_order_nulls_and_microseconds_and_overwrites(
    spark, tmp_path
):
    numbers_df = spark.range(0, 40, numPartitions=12).filter("id >= 10")
    edge_cases_df = make_df(
        spark, "text string, at timestamp", [('\u00e9\n"', day(1)), (None, None)]
    )
    empty_geojson = to_feature_collection(
        make_df(spark, "zcta string, geometry string", [])
    )
    write_documents(
        spark,
        {
            "numbers": to_json_array(numbers_df),
            "odd": to_json_array(edge_cases_df),
            "map": empty_geojson,
        },
        str(tmp_path),
    )

    def read_document(name):
        return json.loads((tmp_path / f"{name}.json").read_text(encoding="utf-8"))

    assert read_document("numbers") == [{"id": number} for number in range(10, 40)]
    assert read_document("odd") == [
        {"text": '\u00e9\n"', "at": "2026-03-01T09:00:00.123456Z"},
        {"text": None, "at": None},
    ]
    assert read_document("map") == {"type": "FeatureCollection", "features": []}
    write_documents(
        spark, {"numbers": to_json_array(numbers_df.limit(0))}, str(tmp_path)
    )
    assert read_document("numbers") == []
