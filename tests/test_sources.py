"""Tests for the source readers. All corrupt and malformed downloads used here are synthetic."""

import io
import json
import random
import zipfile
from collections import Counter
from datetime import UTC, date, datetime

import pyarrow.parquet as pq
import pytest

from blottermap.queries.loading import scans
from blottermap.schemas import DOWNLOAD_TABLES, OFFENSE_FIELDS
from blottermap.sources import (
    boundaries,
    census,
    checks,
    gazetteer,
    landed,
    offense_csv,
    weather,
)
from blottermap.sources.region import scan_region_zones
from blottermap.storage.scratch import checkpoint
from tests import builders
from tests.builders import (
    acs_file,
    collect_multiset,
    county_line,
    day,
    geojson_feature,
    make_df,
    make_numbered_rows,
    collect_rows,
    square,
    table,
    make_zip,
)

RECORD = ",".join("abcdefghijklmnopqr")


@pytest.fixture
def region(spark):
    return make_df(spark, "zcta string", [("00001",), ("00002",)])


def offense_files(spark, bodies):
    return table(
        spark,
        "offense_files",
        [
            builders.offense_file(1, "2023", body, part)
            for part, body in enumerate(bodies)
        ],
    )


def make_gazetteer_files(spark, bodies):
    files = [
        {"file_name": name, "fetched_at": day(1), "body": body}
        for name, body in bodies.items()
    ]
    return table(spark, "gazetteer_files", files)


def test_csv_round_trip(spark):
    rng = random.Random(7)
    tokens = [
        "a",
        " ",
        ",",
        '"',
        '""',
        "\\",
        "\n",
        "\r\n",
        "\r",
        "\u00e9",
        "\U0001f6b2",
        "\u2028",
        "#",
        "\x00",
    ]

    def make_random_value():
        return rng.choice(
            [None, "", "plain", "".join(rng.choices(tokens, k=rng.randrange(1, 6)))]
        )

    records = [tuple(make_random_value() for _ in OFFENSE_FIELDS) for _ in range(400)]
    records += [
        (None,) * 18,
        ("",) * 18,
        ("x",) * 18,
        ("x",) * 18,
        ('long "field",\n' * 50_000, *["y"] * 17),
    ]
    lines = ['\ufeff"any","header"', *map(builders.csv_record, records)]
    parsed_df, _ = offense_csv.scan_offense_csv(
        offense_files(spark, ["\n".join(lines), "\r\n".join(lines) + "\r\n"])
    )
    assert collect_multiset(parsed_df, *OFFENSE_FIELDS) == Counter(2 * records)


def test_malformed_record_rejects_whole_file_and_flags_run(spark, monkeypatch):
    record_counts = {
        "": 0,
        "header only": 0,
        "header only\r\n": 0,
        f"\n{RECORD}": 1,
        f'"two\nline header"\n{RECORD}\n{RECORD}\n': 2,
        f"h\n{RECORD}\n{RECORD},s": None,
        f"h\n{RECORD}\n{RECORD[2:]}": None,
        f"h\n{RECORD}\n\n": None,
        f'h\n{RECORD}\n"{RECORD}\n': None,
        '"h': None,
        "<html>\n<body>\n</html>": None,
    }
    files_df = offense_files(spark, record_counts)
    validation_df = offense_csv.check_offense_files(files_df).join(
        files_df.select("file_name", "body"), "file_name"
    )
    expected = [
        (body, count is not None, count, False) for body, count in record_counts.items()
    ]
    assert collect_multiset(
        validation_df, "body", "ok", "record_count", "run_ok"
    ) == Counter(expected)
    for limit in (100, 0):
        monkeypatch.setattr(offense_csv, "MAX_BROADCAST_NAMES", limit)
        assert [df.count() for df in offense_csv.scan_offense_csv(files_df)] == [3, 6]


def test_large_file_records_are_distributed_across_partitions(spark):
    count = offense_csv.LARGE_BODY_BYTES // len(RECORD)
    parsed_df, _ = offense_csv.scan_offense_csv(
        offense_files(spark, ["header" + f"\n{RECORD}" * count])
    )
    partition_sizes = [
        size
        for _, size in collect_rows(
            parsed_df.selectExpr("spark_partition_id() as task").groupBy("task").count()
        )
    ]
    assert (
        sum(partition_sizes) == count
        and max(partition_sizes) <= 2 * count / spark.sparkContext.defaultParallelism
    )


def test_large_files_split_on_record_boundaries_when_split_starts_inside_quotes(
    spark, tmp_path
):
    rng = random.Random(9)
    values = [None, "", "plain", 'two\n"lines"', "\n\r\n\n", "a,b"]
    records = [tuple(rng.choices(values, k=len(OFFENSE_FIELDS))) for _ in range(300)]
    records[150] = ("a field that spans several splits\n" * 400, *records[150][1:])
    lines = ['"two\nline header"', *map(builders.csv_record, records)]
    bodies = {
        "a+b 2021.csv": "\r\n".join(lines),
        "ends_2022.csv": "\n".join(lines) + "\n",
        "blank_line_2023.csv": "\n".join(lines) + "\n\n",
        "open_quote_2024.csv": "\n".join([*lines, f'"{RECORD}', *[RECORD] * 200]),
        "short_record_2025.csv": "\n".join([*lines[:99], RECORD[2:], *lines[99:]]),
    }
    for name, body in bodies.items():
        (tmp_path / name).write_bytes(body.encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2500")

    chunks_df = checkpoint(
        offense_csv.load_file_bodies(landed.read_offense_files(session, str(tmp_path)))
    )
    parsed_df, _ = offense_csv.scan_offense_csv(chunks_df)
    expected = [(name, *record) for name in list(bodies)[:2] for record in records]
    assert collect_multiset(parsed_df, "file_name", *OFFENSE_FIELDS) == Counter(
        expected
    )
    record_counts = dict(
        collect_rows(
            offense_csv.check_offense_files(chunks_df), "file_name", "record_count"
        )
    )
    assert record_counts == dict(zip(bodies, [300, 300, None, None, None]))
    assert (
        max(
            len(body)
            for (body,) in collect_rows(chunks_df, "body")
            if "several splits" not in body
        )
        < 2 * 2500
    )


def test_region_zones(spark):
    included = [
        county_line("00001", "41051"),
        county_line("00001", "06001"),
        county_line("\t00002\u00a0", " 53033"),
    ]
    excluded = [
        "",
        "1|00003",
        "OID_ZCTA5_20|00004||||||||41",
        county_line("0005", "41"),
        county_line("00006", "04153"),
    ]
    lines_df = table(
        spark,
        "zone_county_lines",
        make_numbered_rows("line_no", "line_text", included + excluded + included),
    )
    assert sorted(collect_rows(scan_region_zones(lines_df))) == [("00001",), ("00002",)]
    assert collect_rows(scan_region_zones(lines_df, states=["04"])) == [("00006",)]


def test_zipped_text_reads_first_text_member_of_valid_archives(spark):
    lines = [str(i) for i in range(gazetteer.LINES_PER_CHUNK + 5)]
    valid_zip = make_zip(
        {"a.TXT": "no", "z/b.txt": " one \r\n\ntwo\rstill two\n", "a.txt": "no"}
    )
    invalid_zips = {
        "cut": valid_zip[:60],
        "flipped": valid_zip.replace(b"still", b"STILL"),
        "html": b"<html>",
        "no text": make_zip({"a.csv": "no"}),
    }
    files_df = make_gazetteer_files(
        spark,
        {
            "sound": valid_zip,
            "long": make_zip({"a.txt": "\n".join(lines)}),
            "blank": make_zip({"a.txt": ""}),
            **invalid_zips,
        },
    )
    expected = [("sound", 1, " one "), ("sound", 2, ""), ("sound", 3, "two\rstill two")]
    expected += [("long", line_no, text) for line_no, text in enumerate(lines, start=1)]
    assert collect_multiset(gazetteer.scan_zipped_text(files_df)) == Counter(expected)
    assert {
        name
        for name, reason in collect_rows(gazetteer.judge_archives(files_df))
        if reason
    } == set(invalid_zips)


def test_zipped_text_matches_zipfile_on_input_dataset(spark, data_dir):
    expected = []
    for file in pq.read_table(f"{data_dir}/gazetteer_files.parquet").to_pylist():
        if zipfile.is_zipfile(io.BytesIO(file["body"])):
            archive = zipfile.ZipFile(io.BytesIO(file["body"]))
            for member in [
                name for name in archive.namelist() if name.endswith(".txt")
            ][:1]:
                lines = archive.read(member).splitlines()
                expected += [
                    (file["file_name"], line_no, line.decode())
                    for line_no, line in enumerate(lines, start=1)
                ]
    assert expected and collect_multiset(
        scans.scan_zipped_text(spark, data_dir)
    ) == Counter(expected)


def test_gazetteer_keeps_regional_lines_with_finite_coordinates(spark, region):
    points = [
        (" 00001 ", "+4.5e1", " -122 "),
        ("00002", "NaN", "1"),
        ("00002", "1", " "),
        ("99999", "1", "1"),
    ]
    lines = [
        "GEOID\tother",
        "",
        "00002\tshort",
        *(builders.gazetteer_line(*point) for point in 2 * points),
    ]
    parsed_df = gazetteer.scan_gazetteer(
        make_gazetteer_files(spark, {"a": make_zip({"a.txt": "\r\n".join(lines)})}),
        region,
    )
    assert collect_rows(parsed_df) == 2 * [("a", "00001", 45.0, -122.0)]


def test_census_rows(spark, region):
    reordered = [
        [*builders.ACS_HEADER[:5], "state", census.ZONE_HEADER],
        ["x", "1", "2", "3", "4", "00002", "00001"],
    ]
    edge_cases = [
        ["x", " 0 ", "-666666666", None, "3000000000", "00002"],
        ["x", "1", "1", "1", "1", " 00001"],
        ["short"],
    ]
    files = [
        acs_file("2020", json.dumps(reordered)),
        acs_file("2021", edge_cases),
        acs_file("2022", json.dumps([["no zone column"], ["00001"]])),
        acs_file("2023", json.dumps(reordered) + " trailing text"),
    ]
    assert sorted(
        collect_rows(census.scan_acs_json(table(spark, "acs_files", files), region))
    ) == [
        ("acs_2020.json", "00001", "2020", 1, 2, 3, 4),
        ("acs_2021.json", "00002", "2021", 0, None, None, None),
    ]


@pytest.mark.parametrize(
    ("files", "stored", "missing"),
    [
        ([], [], ["2022"]),
        ([acs_file("2019", [["x"]])], ["2022"], []),
        (
            [acs_file("2025", [["x"]]), acs_file("2026", "<html>")],
            ["2019", "2023", "2023"],
            ["2022", "2024", "2025"],
        ),
    ],
)
def test_missing_vintages(spark, files, stored, missing):
    acs_df = table(spark, "acs_zcta", [{"acs_year": year} for year in stored])
    years_df = census.missing_vintages(table(spark, "acs_files", files), acs_df)
    assert sorted(year for (year,) in collect_rows(years_df)) == missing


def test_features_are_normalized_to_multipolygons(spark, region):
    ring = square(0.1, 1e-7)
    reordered = {
        "geometry": {"bbox": [], "coordinates": [[ring]], "type": "MultiPolygon"},
        "properties": {"ZCTA5CE20": "00001"},
    }
    json_lines = [geojson_feature("\t00001 ", [ring]), json.dumps(reordered)]
    json_lines += [
        geojson_feature("99999", [ring]),
        geojson_feature(None, [ring]),
        geojson_feature("00002", [1, 2], "Point"),
        json_lines[0][:-1],
        json_lines[0] + "}",
    ]
    json_lines += [json.dumps({"properties": {"ZCTA5CE20": "00002"}, "geometry": None})]
    features_df = table(
        spark,
        "boundary_features",
        make_numbered_rows("feature_no", "feature_json", json_lines),
    )
    parsed_df = boundaries.scan_zone_features(features_df, region)
    assert sorted(collect_rows(parsed_df)) == [
        (1, "00001", [[ring]]),
        (2, "00001", [[ring]]),
    ]


def test_weather_emits_one_row_per_time_array_element(spark):
    short_metrics = {
        "time": ["2023-01-01", None, "2023-02-30", 5],
        "temperature_2m_max": [1, "2", True],
    }
    long_metrics = {
        "time": ["2023-01-01"],
        "temperature_2m_max": "broken",
        "precipitation_sum": [1e-1, 9.0],
    }
    bodies = [
        json.dumps({"daily": short_metrics}),
        json.dumps({"daily": long_metrics}),
        "{}",
        '{"daily": []}',
        '{"daily": {}}',
        "<html>",
    ]
    files_df = table(
        spark,
        "weather_files",
        [builders.weather_file(run, body) for run, body in enumerate(bodies, start=1)],
    )
    assert collect_rows(
        weather.scan_weather_json(files_df)
        .orderBy("file_name", "day_no")
        .drop("file_name")
    ) == [
        (0, day(1), date(2023, 1, 1), 1.0, None),
        (1, day(1), None, None, None),
        (2, day(1), None, None, None),
        (3, day(1), None, None, None),
        (0, day(2), date(2023, 1, 1), None, 0.1),
    ]


def test_payload_checks(spark):
    bodies = [
        " [[], []]\n",
        "[[]]",
        "[[], null]",
        "[[], 1]",
        '[[], "[]"]',
        "{}",
        "[[], [",
    ]
    downloads = {
        "acs_files": [acs_file(str(2000 + i), body) for i, body in enumerate(bodies)],
        "weather_files": [
            builders.weather_file(1, "{}"),
            builders.weather_file(2, "[]"),
        ],
        "zone_county_lines": make_numbered_rows(
            "line_no",
            "line_text",
            [" ", "\t<!DOCTYPE html>", county_line("00001", "41")],
        ),
        "boundary_features": [],
    }
    results = collect_rows(
        checks.check_payloads(
            {name: table(spark, name, rows) for name, rows in downloads.items()}
        )
    )
    assert len(results) == 11
    assert {name for _, name, ok, _ in results if ok} == {
        "acs_2000.json",
        "weather_1.json",
    }
    assert all(ok != bool(reason) for _, _, ok, reason in results)


def test_key_checks_count_per_file(spark):
    weather_rows = (
        [("a", date(2023, 1, 1))] * 3 + [("a", None)] * 2 + [("b", date(2023, 1, 1))]
    )
    batches = {
        "weather_daily": make_df(
            spark, "file_name string, obs_date date", weather_rows
        ),
        "zcta_geometry": make_df(
            spark, "zcta string, geom array<int>", [("00001", None), ("00002", [])]
        ),
    }
    assert collect_multiset(checks.check_keys(batches)) == Counter(
        [
            ("weather_daily", "a", 5, 2, 1, False),
            ("weather_daily", "b", 1, 0, 0, True),
            ("zcta_geometry", None, 2, 1, 0, False),
        ]
    )


def test_checks_match_scans_on_input_dataset(spark, data_dir, sql):
    row_counts = Counter(
        name
        for (name,) in collect_rows(scans.scan_gazetteer(spark, data_dir), "file_name")
    )
    row_counts.update(
        sql.result("scan_acs_json")["file_name"].to_pylist()
        + sql.result("scan_weather_json")["file_name"].to_pylist()
    )
    row_counts[None] = sql.result("scan_zone_features").num_rows
    assert (
        dict(collect_rows(scans.check_keys(spark, data_dir), "file_name", "row_count"))
        == row_counts
    )
    rejected_files = {
        name
        for name, ok in collect_rows(
            scans.check_payloads(spark, data_dir), "file_name", "ok"
        )
        if not ok
    }
    assert rejected_files and rejected_files.isdisjoint(row_counts)


def test_landed_files_match_download_table_schemas(spark, tmp_path):
    dataset = builders.make_sample_dataset()
    landing_zone = landed.LandingZone(
        spark, builders.write_landing_files(tmp_path, dataset)
    )
    for name, schema in DOWNLOAD_TABLES.items():
        df = (
            offense_csv.load_file_bodies(landing_zone.read(name))
            if name == "offense_files"
            else landing_zone.read(name)
        )
        assert df.schema.simpleString() == schema.simpleString()
        assert df.count() == len(dataset[name])
    assert scans.scan_gazetteer(spark, landing_zone.path).count() == 3
    (tmp_path / "boundary_features" / "more.geojsonl").write_text(
        geojson_feature("00004", []) + "\n\n" + geojson_feature("00005", [])
    )
    assert (
        boundaries.scan_national_features(
            landing_zone.read("boundary_features")
        ).count()
        == 5
    )


def test_year_and_run_timestamp_are_parsed_from_file_names(spark, tmp_path):
    for name in (
        "a_2025_20260406_000001.csv",
        "b_2026_20260406T090012.csv",
        "c_2022.csv",
        "d_2023.csv",
        "notes.txt",
    ):
        (tmp_path / name).write_text("header\n")
    a, b, c, d = collect_rows(
        landed.read_offense_files(spark, str(tmp_path)).orderBy("file_name"),
        "file_year",
        "run_at",
    )
    assert (a, b) == (
        ("2025", datetime(2026, 4, 6, tzinfo=UTC)),
        ("2026", datetime(2026, 4, 6, 9, 0, 12, tzinfo=UTC)),
    )
    assert (c[0], d[0]) == ("2022", "2023") and c[1] == d[1]
