"""Tests for tool call linking and validation. All conversations are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from blottermap.llm.json_schema import find_schema_violations
from blottermap.llm.tool_calls import link_tool_calls, render_conversations
from tests.llm.samples import table

SCHEMA = """conv_id long, turn long, role string, text string,
    tool_calls array<struct<id string, name string, arguments string>>, tool_call_id string"""
TOOLS = {
    "any": {},
    "add": {"properties": {"x": {"type": "integer"}}, "required": ["x"]},
}
LONG_TEXT = 'say "é"\n' * 50_000


def make_assistant_message(
    conv_id: int | None, turn: int | None, *calls: tuple | None
) -> tuple:
    return conv_id, turn, "assistant", None, list(calls), None


def result(conv_id: int | None, turn: int | None, call_id: str) -> tuple:
    return conv_id, turn, "tool", f"result of {call_id}", None, call_id


def make_dependent_call(call_id: str, *dependencies: str) -> tuple:
    return (
        call_id,
        "any",
        json.dumps({"inputs": [{"$ref": dependency} for dependency in dependencies]}),
    )


MESSAGES = [
    (1, 0, "user", LONG_TEXT, None, None),
    make_assistant_message(
        1,
        1,
        make_dependent_call("d", "b", "c"),
        make_dependent_call("b", "a"),
        make_dependent_call("c", "a"),
        make_dependent_call("a"),
    ),
    (1, 2, "user", "go on", [], None),
    make_assistant_message(1, 3, ("e", "add", '{"x": {"$ref": "d"}}')),
    *(
        result(1, turn, call_id)
        for turn, call_id in [(0, "d"), (9, "a"), (None, "b"), (2, "c"), (4, "e")]
    ),
    make_assistant_message(
        2,
        0,
        ("a", "any", '{ "b": [1.50, 2.0, null], "a": {"z": "\\u00e9\\/", "y": true} }'),
    ),
    result(2, 1, "a"),
    make_assistant_message(
        3,
        0,
        make_dependent_call("p", "q"),
        make_dependent_call("q", "p"),
        make_dependent_call("r", "p"),
        make_dependent_call("s", "later", "nowhere"),
    ),
    make_assistant_message(
        3,
        1,
        ("later", "add", '{"x": "1"}'),
        ("cut", "add", '{"x": '),
        ("odd", "other", "{}"),
    ),
    *(
        result(3, 2, call_id)
        for call_id in ("p", "q", "r", "s", "later", "cut", "stray")
    ),
    *[make_assistant_message(4, 0, make_dependent_call("a")), result(4, 1, "a")] * 2,
    make_assistant_message(None, None, (None, None, None), None),
    (None, 5, None, None, None, None),
]


@pytest.fixture(scope="module")
def linked(spark):
    return link_tool_calls(table(spark, MESSAGES, SCHEMA), TOOLS)


@pytest.fixture(scope="module")
def conversations(linked):
    rows = sorted(linked.collect(), key=lambda row: row.position)
    return {
        conv_id: [row for row in rows if row.conv_id == conv_id]
        for conv_id in (1, 2, 3, 4, None)
    }


def test_message_positions_are_unique_and_contiguous(conversations):
    for conv_id, rows in conversations.items():
        assert [row.position for row in rows] == list(
            range(sum(message[0] == conv_id for message in MESSAGES))
        )


def test_calls_are_topologically_sorted_and_followed_by_results(conversations):
    messages = [json.loads(row.json) for row in conversations[1]]
    order = [message.get("tool_call_id", message["role"]) for message in messages]
    assert order == ["user", "assistant", "a", "b", "c", "d", "user", "assistant", "e"]
    assert [call["id"] for call in messages[1]["tool_calls"]] == ["a", "b", "c", "d"]
    assert messages[0]["content"] == LONG_TEXT
    assert not any(row.errors for row in conversations[1])


def test_json_is_canonical(conversations):
    assert [row.json for row in conversations[2]] == [
        '{"role":"assistant","tool_calls":[{"arguments":{"a":{"y":true,"z":"é/"},"b":[1.5,2,null]},'
        '"id":"a","name":"any"}]}',
        '{"content":"result of a","name":"any","role":"tool","tool_call_id":"a"}',
    ]
    for text in (row.json for rows in conversations.values() for row in rows):
        assert text == json.dumps(
            json.loads(text), sort_keys=True, separators=(",", ":"), ensure_ascii=False
        )


def test_errors_are_reported_on_offending_message(conversations):
    assert [sorted(row.errors) for row in conversations[3] if row.errors] == [
        [
            "later: reference to a later call",
            "nowhere: reference without call",
            *(f"{call_id}: waits on a cycle" for call_id in "pqr"),
        ],
        [
            "cut: arguments are not JSON",
            "later: $.x: type",
            "odd: no result",
            "odd: unknown tool",
        ],
        ["stray: result without call"],
    ]


def test_duplicate_rows_and_nulls_are_preserved_and_reported(conversations):
    assert (
        sorted(row.errors for row in conversations[4])
        == [["a: repeated call"]] * 2 + [["a: repeated result"]] * 2
    )
    assert [row.json for row in conversations[None]] == [
        "{}",
        '{"role":"assistant","tool_calls":[{},{}]}',
    ]
    assert set(conversations[None][1].errors) == {
        "arguments are not JSON",
        "call without id",
    }


def test_long_conversations_are_rendered_in_parts(linked, conversations):
    parts = (
        render_conversations(linked, part_messages=4)
        .filter("conv_id = 1")
        .orderBy("part")
        .collect()
    )
    rendered = [
        message for part in parts for message in json.loads(part.json)["messages"]
    ]
    assert len(parts) == 3 and rendered == [
        json.loads(row.json) for row in conversations[1]
    ]


def test_empty_input_returns_no_messages(spark):
    assert link_tool_calls(table(spark, [], SCHEMA), {}).collect() == []


def test_each_schema_keyword_is_checked(spark):
    schema = {
        "type": "object",
        "required": ["n"],
        "additionalProperties": False,
        "properties": {
            "n": {"type": ["integer", "null"], "minimum": 1, "exclusiveMaximum": 10},
            "code": {"minLength": 2, "maxLength": 3, "pattern": "^[a-z]"},
            "list": {"maxItems": 2, "items": {"enum": ["a", 1, None]}},
            "flags": {"additionalProperties": {"type": "boolean"}},
        },
    }
    expected = {
        '{"n": 2.0, "code": "ab", "list": [null, 1.0], "flags": {"x": true}}': [],
        '{"n": null, "code": 5}': [],
        "[]": ["$: type"],
        '{"N": 1}': ["$: additionalProperties", "$: required n"],
        '{"n": 0.5}': ["$.n: minimum", "$.n: type"],
        '{"n": true, "code": "A"}': [
            "$.code: minLength",
            "$.code: pattern",
            "$.n: type",
        ],
        '{"n": 10, "list": ["1", 2, "a"]}': [
            "$.list: maxItems",
            "$.list[]: enum",
            "$.n: exclusiveMaximum",
        ],
        '{"n": 1, "flags": {"x": 0}}': ["$.flags.*: type"],
    }
    json_df = table(spark, [(text,) for text in expected], "text string")
    assert (
        dict(
            json_df.select(
                "text",
                F.sort_array(find_schema_violations(F.parse_json("text"), schema)),
            ).collect()
        )
        == expected
    )
    with pytest.raises(ValueError, match="oneOf"):
        find_schema_violations(F.parse_json("text"), {"items": {"oneOf": []}})
