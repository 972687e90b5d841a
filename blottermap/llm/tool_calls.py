"""Turning logged conversations with tool use into ordered, checked and canonical JSON, in built-in functions only.

A message has ``conv_id``, ``turn``, ``role`` and ``text``. One that calls tools lists them in ``tool_calls``, each with
an ``id``, a ``name`` and its ``arguments`` as JSON text. A result names its call in ``tool_call_id``. Any argument may
be ``{"$ref": "<id>"}``, which stands for the result of another call of the same or an earlier message.
"""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blottermap.llm.corpus import row_key, materialize_with_row_ids
from blottermap.llm.grouping import with_auto_bucketed_prefix_sum
from blottermap.llm.json_schema import find_schema_violations
from blottermap.operators.relational import join_around_hot_keys, union_all
from blottermap.storage.scratch import write_scratch_table

REFERENCE = r'\{"\$ref":("(?:[^"\\]|\\.)*+")\}'
MAX_MESSAGES_PER_PART = 1024


def link_tool_calls(
    messages: DataFrame, tools: Mapping[str, Mapping[str, Any]]
) -> DataFrame:
    """One row per message: ``conv_id``, ``turn``, ``role``, its ``position`` from 0, its ``json`` and its ``errors``.

    ``tools`` gives the JSON Schema of each tool's arguments. Messages keep the order of their turns, but the calls of
    a message are sorted so that each follows those it refers to, and results follow that message in the same order,
    whenever they were logged. The JSON has sorted keys, no white space, no null members and one spelling of each
    string and plain number. Arguments that are not JSON are kept as a string.

    Nothing is dropped or shortened. Errors are ``"<call id>: <fault>"``, for unknown tools, malformed or invalid
    arguments, cycles, references to unknown or later calls, and calls or results that are missing or repeated. A null
    ``conv_id`` is one conversation, null turns come last, a null call id matches nothing, and ties are broken by a
    digest of the row. Repeated rows stay, other columns may have any name, and an empty table gives an empty result.
    """
    logged = messages.select(
        "conv_id", "turn", "role", "text", "tool_calls", "tool_call_id"
    )
    keyed = logged.select("*", row_key(logged))
    outline = materialize_with_row_ids(
        _with_sorted_calls(_with_validated_calls(keyed.drop("text"), tools)),
        "row_no",
        "messages",
    )

    own_slot = F.struct(_message_sort_key().alias("message"), F.lit(-1).alias("place"))
    slotted = (
        outline.select("conv_id", "turn", "row_key", "row_no")
        .join(_validate_call_links(outline), "row_no", "left")
        .withColumn("slot", F.coalesce("answered.slot", own_slot))
    )
    placed = with_auto_bucketed_prefix_sum(
        slotted,
        "position",
        F.lit(1),
        ["conv_id"],
        ["slot", "turn", "row_key", "row_no"],
    )
    whole = placed.join(
        outline.select("row_no", "role", "tool_call_id", "calls"), "row_no"
    ).join(keyed.select("row_key", "text").dropDuplicates(["row_key"]), "row_key")
    errors = "concat(flatten(transform(calls, c -> transform(c.faults, f -> concat_ws(': ', c.id, f)))), link_errors)"
    return whole.withColumn("link_errors", F.coalesce("link_errors", F.array())).select(
        "conv_id",
        "turn",
        "role",
        "position",
        _message_json().alias("json"),
        F.expr(f"{errors} as errors"),
    )


def render_conversations(
    linked: DataFrame, part_messages: int = MAX_MESSAGES_PER_PART
) -> DataFrame:
    """Each conversation as ``{"messages": [...]}``. One of more than ``part_messages`` goes on in further parts."""
    in_order = F.sort_array(F.collect_list(F.struct("position", "json")))["json"]
    return linked.groupBy(
        "conv_id", F.floor(F.col("position") / part_messages).alias("part")
    ).agg(
        F.concat(
            F.lit('{"messages":['), F.array_join(in_order, ","), F.lit("]}")
        ).alias("json"),
        F.sum(F.size("errors")).alias("n_errors"),
    )


def _with_validated_calls(
    messages: DataFrame, tools: Mapping[str, Mapping[str, Any]]
) -> DataFrame:
    """Replace ``tool_calls`` by ``calls``, with canonical arguments, the ids that each ``needs`` and its ``faults``."""

    def parsed(call: Column) -> Column:
        return F.struct(
            call.alias("logged"), F.try_parse_json(call["arguments"]).alias("value")
        )

    def checked(call: Column) -> Column:
        name = call["logged"]["name"]
        value = call["value"]
        faults = F.when(value.isNull(), F.array(F.lit("arguments are not JSON")))
        for tool, schema in tools.items():
            faults = faults.when(
                name == tool, find_schema_violations(value, schema, wildcard=REFERENCE)
            )
        arguments = F.to_json(
            F.coalesce(value, call["logged"]["arguments"].cast("variant"))
        )
        quoted_ids = F.regexp_extract_all(
            F.coalesce(arguments, F.lit("")), F.lit(REFERENCE)
        )
        return F.struct(
            call["logged"]["id"].alias("id"),
            name.alias("name"),
            arguments.alias("arguments"),
            F.transform(
                F.array_distinct(quoted_ids),
                lambda each: F.parse_json(each).cast("string"),
            ).alias("needs"),
            faults.otherwise(F.array(F.lit("unknown tool"))).alias("faults"),
        )

    calls = F.transform(
        F.transform(F.coalesce("tool_calls", F.array()), parsed), checked
    )
    return messages.withColumn("calls", calls).drop("tool_calls")


def _with_sorted_calls(messages: DataFrame) -> DataFrame:
    """Kahn's topological sort within each row: round by round, the calls whose needs are met go next."""
    places = "transform(calls, (call, place) -> place)"
    waits_for = "transform(calls, c -> array_remove(transform(c.needs, n -> int(array_position(calls.id, n)) - 1), -1))"
    ready = "filter(array_except(places, state.done), p -> forall(waits_for[p], n -> array_contains(state.done, n)))"
    done = f"""aggregate(
        places,
        named_struct('done', cast(array() as array<int>), 'before', -1),
        (state, round) -> if(
            size(state.done) in (state.before, size(places)),
            state,
            named_struct('done', concat(state.done, {ready}), 'before', size(state.done))
        )
    ).done"""
    calls = F.col("calls")

    def stuck(place: Column) -> Column:
        return calls[place].withField(
            "faults", F.array_append(calls[place]["faults"], "waits on a cycle")
        )

    in_order = F.concat(
        F.transform("done", lambda p: calls[p]),
        F.transform(F.array_except("places", "done"), stuck),
    )
    return (
        messages.withColumns({"places": F.expr(places), "waits_for": F.expr(waits_for)})
        .withColumn("done", F.expr(done))
        .withColumn("calls", in_order)
        .select(messages.columns)
    )


def _validate_call_links(outline: DataFrame) -> DataFrame:
    """For each message that mentions a call: its ``link_errors``, and for a result the call that it ``answered``."""
    messages = outline.select(
        "conv_id",
        "row_no",
        "tool_call_id",
        "calls",
        _message_sort_key().alias("message"),
    )
    calls = messages.select(
        "conv_id", "row_no", "message", F.posexplode("calls").alias("place", "call")
    )

    def mentions(rows: DataFrame, kind: str, call_id: str) -> DataFrame:
        key = F.struct("conv_id", F.col(call_id).alias("id"))
        return rows.select(key.alias("key"), F.lit(kind).alias("kind"), "*")

    made = mentions(calls, "call", "call.id")
    results = mentions(
        messages.filter("tool_call_id is not null"), "result", "tool_call_id"
    )
    references = mentions(
        calls.withColumn("needed", F.explode("call.needs")), "reference", "needed"
    )

    first_call = F.min(
        F.struct(F.struct("message", "place").alias("slot"), "call.name")
    ).alias("first_call")
    calls_by_id = (
        made.filter("key.id is not null")
        .groupBy("key")
        .agg(first_call, F.count("*").alias("n_calls"))
    )
    results_by_id = results.groupBy("key").agg(F.count("*").alias("n_results"))
    links = write_scratch_table(
        calls_by_id.join(results_by_id.hint("shuffle_hash"), "key", "left"),
        "tool-links",
    )

    fault = """case
        when kind = 'call' and key.id is null then 'call without id'
        when kind = 'call' and n_calls > 1 then 'repeated call'
        when kind = 'call' and n_results is null then 'no result'
        when n_calls is null then concat(kind, ' without call')
        when kind = 'result' and n_results > 1 then 'repeated result'
        when kind = 'reference' and first_call.slot.message > message then 'reference to a later call'
    end"""
    every = union_all(
        rows.select("key", "kind", "row_no", "message")
        for rows in (made, results, references)
    )
    judged = join_around_hot_keys(every, links, ["key"]).withColumn(
        "fault", F.expr(fault)
    )
    error = F.when(F.col("fault").isNotNull(), F.concat_ws(": ", "key.id", "fault"))
    return judged.groupBy("row_no").agg(
        F.sort_array(F.collect_set(error)).alias("link_errors"),
        F.min(F.when(F.col("kind") == "result", F.col("first_call"))).alias("answered"),
    )


def _message_sort_key() -> Column:
    return F.struct(F.isnull("turn").alias("lacks_turn"), "turn", "row_key", "row_no")


def _message_json() -> Column:
    calls = "transform(calls, c -> named_struct('arguments', parse_json(c.arguments), 'id', c.id, 'name', c.name))"
    message = F.struct(
        F.col("text").alias("content"),
        "answered.name",
        "role",
        "tool_call_id",
        F.when(F.size("calls") > 0, F.expr(calls)).alias("tool_calls"),
    )
    return F.to_json(message, {"ignoreNullFields": "true"})
