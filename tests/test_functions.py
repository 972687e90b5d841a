"""Tests for the column functions. The malformed inputs are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from blottermap.functions import parsing
from blottermap.functions.json_text import is_json
from blottermap.functions.measures import pearson, round_half_away
from blottermap.functions.sphere import great_circle_m
from tests.builders import make_df, collect_rows

VALID_PARSE_CASES = {
    parsing.clean_text: {" a b ": "a b", "\ta\n": "\ta\n", "\u00a0": "\u00a0"},
    parsing.parse_count: {
        " 2 ": 2,
        "007": 7,
        "0": 0,
        "2147483647": 2147483647,
        "0" * 30 + "1": 1,
    },
    parsing.parse_coordinate: {"-122.5": -122.5, " 45 ": 45.0, "999.0": 999.0},
    parsing.parse_acs_int: {"0": 0, "\t12\u00a0": 12, "99999999999": 99999999999},
    parsing.parse_finite_number: {"+1.5e1": 15.0, " .5\r": 0.5, "5.": 5.0},
    parsing.parse_us_date: {
        "1/5/2023": date(2023, 1, 5),
        " 02/29/2024 ": date(2024, 2, 29),
        "1/1/1900": date(1900, 1, 1),
    },
    parsing.parse_iso_date: {"2024-02-29": date(2024, 2, 29)},
    parsing.parse_iso_month: {"2023-05": date(2023, 5, 1)},
    parsing.parse_hour: {
        "9:05": 9,
        "09:05": 9,
        " 905 ": 9,
        "0030": 0,
        "1299": 12,
        "23:59": 23,
        "240": 2,
    },
    parsing.parse_month_label: {
        "March 2023": date(2023, 3, 1),
        " MAY   2023 ": date(2023, 5, 1),
    },
    parsing.label_year: {"Mar 2023": "2023", "2023": "2023"},
}
INVALID_PARSE_INPUTS = {
    parsing.clean_text: [],
    parsing.parse_count: [
        "-1",
        "+1",
        "1.0",
        "2147483648",
        "\uff12",
        "1\n",
        "\t1",
        "1 1",
    ],
    parsing.parse_coordinate: [".5", "5.", "1e3", "+1", "NaN", "1d", "1.5\n"],
    parsing.parse_acs_int: ["-666666666", "N/A", "1.0", "1e3", "9" * 20],
    parsing.parse_finite_number: ["NaN", "Infinity", "1e999", "0x10", "1d", "."],
    parsing.parse_us_date: [
        "2/30/2023",
        "2023-01-05",
        "1/5/23",
        "13/1/2023",
        "1/5/2023\n",
        "1/5/2023 9:00",
        "1/1/0000",
    ],
    parsing.parse_iso_date: [
        "2023-02-29",
        "2023-1-5",
        " 2023-01-05",
        "2023-01-05T00:00",
    ],
    parsing.parse_iso_month: ["2023-13", "2023-00", "2023-5", "2023-05-01", "latest"],
    parsing.parse_hour: ["30", "2400", "24:00", "09:05:00", "9:5", "12345", "905\n"],
    parsing.parse_month_label: [
        "Mar 2023",
        "Pending",
        "March 23",
        "March\t2023",
        "March2023",
        "Augu\u017ft 2023",
    ],
    parsing.label_year: ["March 2023 ", "Pending", "023"],
}


@pytest.mark.parametrize("parse", VALID_PARSE_CASES, ids=lambda parse: parse.__name__)
def test_parser(spark, parse):
    cases = VALID_PARSE_CASES[parse] | dict.fromkeys(
        [None, "", "   ", *INVALID_PARSE_INPUTS[parse]]
    )
    input_df = make_df(spark, "text string", [(text,) for text in cases]).repartition(1)
    assert dict(collect_rows(input_df.select("text", parse(F.col("text"))))) == cases


def test_is_json_requires_exactly_one_value(spark):
    valid = ["{}", ' \n{"a": [1, {"b": null}]}\r\n', '{"a": 1, "a": 2}']
    invalid = [
        "",
        "[]",
        "null",
        "{",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        "<html>",
    ]
    input_df = make_df(spark, "text string", [(text,) for text in valid + invalid])
    result = dict(collect_rows(input_df.select("text", is_json(F.col("text"), "{"))))
    assert result == dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)


def test_rounds_half_away_from_zero_and_ignores_floating_point_error(spark):
    cases = {
        0.25: 0.3,
        -0.25: -0.3,
        0.24999999999999: 0.3,
        0.2499999: 0.2,
        1e300: 1e300,
    }
    input_df = make_df(spark, "value double", [(value,) for value in cases])
    assert (
        dict(collect_rows(input_df.select("value", round_half_away(F.col("value"), 1))))
        == cases
    )


def test_pearson_is_null_when_undefined(spark):
    groups = {
        "falling": [(1.0, 4.0), (2.0, 2.0), (3.0, None)],
        "no pair": [(1.0, None), (None, 1.0)],
        "one pair": [(1.0, 2.0)],
        "constant": [(float(x), 0.1) for x in range(77)],
        "constant where paired": [(1.0, 5.0), (2.0, 5.0), (None, 9.0)],
        "constant but for noise": [(1.0, 0.1 + 0.2), (2.0, 0.3)],
    }
    pairs_df = make_df(
        spark,
        "name string, x double, y double",
        [(name, *pair) for name in groups for pair in groups[name]],
    )
    result = dict(
        collect_rows(
            pairs_df.repartition(7).groupBy("name").agg(pearson(F.col("x"), F.col("y")))
        )
    )
    assert result == dict.fromkeys(groups) | {"falling": pytest.approx(-1)}


def test_great_circle_distance_across_antimeridian_and_to_antipode(spark):
    points_df = make_df(
        spark,
        "a double, b double, c double, d double",
        [(0, 179.5, 0, -179.5), (10, 20, -10, -160)],
    )
    distances = [
        row[0]
        for row in collect_rows(points_df.select(great_circle_m(*map(F.col, "abcd"))))
    ]
    assert distances == pytest.approx([111195.08, 180 * 111195.08])
