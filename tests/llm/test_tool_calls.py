"""Test tool call linking, ordering, validation and serialization. All chat turns are synthetic."""

import json
import random
import re

import pytest
from pyspark.sql.functions import col, parse_json

from tests.llm.support import LONG_TEXT, with_clashing_columns
from tests.support import collect_sorted_rows
from tillhouse.llm.tool_calls import format_conversations, link_tool_calls
from tillhouse.llm.tool_schemas import find_violations

LOG_SCHEMA = """conv_id LONG, turn LONG, role STRING, text STRING,
    tool_calls ARRAY<STRUCT<id: STRING, name: STRING, arguments: STRING>>, tool_call_id STRING"""

TOOLS = {
    "echo": {},
    "order": {
        "type": "object",
        "required": ["item"],
        "additionalProperties": False,
        "properties": {
            "item": {
                "type": "string",
                "minLength": 2,
                "maxLength": 5,
                "pattern": "^[a-z]+$",
            },
            "count": {"type": ["integer", "null"], "minimum": 1, "maximum": 9},
            "size": {"enum": ["S", 4, True]},
            "boxes": {
                "type": "array",
                "items": {
                    "required": ["kg"],
                    "additionalProperties": {"type": "number"},
                },
            },
        },
    },
}


def make_message_row(turn, role, text, conv_id=1):
    return conv_id, turn, role, text, None, None


def make_tool_call_row(turn, *tool_calls, conv_id=1):
    return conv_id, turn, "assistant", None, list(tool_calls), None


def echo(call_id, *dep_ids):
    return call_id, "echo", json.dumps({"of": [{"$ref": dep_id} for dep_id in dep_ids]})


def result(turn, call_id, text="done", conv_id=1):
    return conv_id, turn, "tool", text, None, call_id


def make_log_df(spark, rows):
    return with_clashing_columns(spark.createDataFrame(rows, LOG_SCHEMA).coalesce(2))


def to_canonical_json(*messages):
    return json.dumps(
        {"messages": messages},
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
    )


def test_validates_arguments_recursively(spark):
    expected = {
        '{"item": "tee", "count": 2.0, "size": 4, "boxes": [{"kg": 1.5}, 7]}': [],
        '{"item": {"$ref": "a"}, "count": null}': [],
        '{"item": null, "count": "3", "size": "4"}': [
            "type:$.item",
            "type:$.count",
            "enum:$.size",
        ],
        '{"Item": "tee"}': ["required:$.item", "additionalProperties:$.Item"],
        '{"item": "jackets", "count": 0.5}': [
            "maxLength:$.item",
            "type:$.count",
            "minimum:$.count",
        ],
        '{"item": "T", "count": 1e1}': [
            "minLength:$.item",
            "pattern:$.item",
            "maximum:$.count",
        ],
        '{"item": "tee", "boxes": [{}, {"kg": "1"}, {}]}': [
            "required:$.boxes[].kg",
            "type:$.boxes[].*",
        ],
        "[1]": ["type:$"],
        None: [],
    }
    arguments_df = spark.createDataFrame([(text,) for text in expected], "text STRING")
    assert (
        dict(
            arguments_df.select(
                "text", find_violations(parse_json("text"), TOOLS["order"])
            ).collect()
        )
        == expected
    )


def test_rejects_unsupported_schema_keyword(spark):
    with pytest.raises(ValueError, match=r"\$\.a .* oneOf"):
        find_violations(col("value"), {"properties": {"a": {"oneOf": []}}})


def test_formats_canonical_json_with_calls_and_results_in_dependency_order(
    spark, capsys
):
    order_call = (
        "b",
        "order",
        ' {"size":"S", "item": {"$ref" : "a\\"\\u00e9"},\n"count": 2.0} ',
    )
    rows = [
        make_message_row(4, "assistant", "Ordered."),
        result(2, "b"),
        make_message_row(0, "user", 'One "tee"\n🧦'),
        result(9, 'a"é', "tee"),
    ]
    formatted_df = format_conversations(
        make_log_df(
            spark, [*rows, make_tool_call_row(1, order_call, ('a"é', "echo", None))] * 2
        ),
        TOOLS,
    )
    expected_calls = [
        {"id": 'a"é', "name": "echo", "arguments": {}},
        {
            "id": "b",
            "name": "order",
            "arguments": {"item": {"$ref": 'a"é'}, "size": "S", "count": 2},
        },
    ]
    expected = to_canonical_json(
        {"role": "user", "content": 'One "tee"\n🧦'},
        {"role": "assistant", "tool_calls": expected_calls},
        {"role": "tool", "tool_call_id": 'a"é', "content": "tee"},
        {"role": "tool", "tool_call_id": "b", "content": "done"},
        {"role": "assistant", "content": "Ordered."},
    )
    assert collect_sorted_rows(formatted_df) == [(1, 0, expected, 5, 2, [], True)]
    formatted_df.explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_sorts_random_call_graphs_topologically(spark):
    rng, rows, dependencies = random.Random(5), [], {}
    for conv_id in range(20):
        for n in range(12):
            dependencies[conv_id, str(n)] = [
                str(predecessor) for predecessor in range(n) if rng.random() < 0.2
            ]
        shuffled_calls = (
            echo(str(n), *dependencies[conv_id, str(n)])
            for n in rng.sample(range(12), 12)
        )
        rows.append(make_tool_call_row(0, *shuffled_calls, conv_id=conv_id))
        rows += [result(1 + n, str(n), f"{conv_id}/{n}", conv_id) for n in range(12)]
    linked_calls = link_tool_calls(make_log_df(spark, rows), TOOLS).collect()
    steps = {(row.conv_id, row.call_id): row.step for row in linked_calls}
    assert [
        (row.result == f"{row.conv_id}/{row.call_id}", row.problems)
        for row in linked_calls
    ] == [(True, [])] * 240
    assert all(
        steps[conv_id, dep_id] < steps[conv_id, call_id]
        for (conv_id, call_id), dep_ids in dependencies.items()
        for dep_id in dep_ids
    )


def test_reports_each_validation_error_type(spark):
    first_turn_calls = [
        echo("fine"),
        echo("x", "y"),
        echo("y", "x"),
        echo("early", "late"),
        echo("lost", "nobody"),
        echo("twice"),
    ]
    first_turn_calls += [
        ("broken", "echo", "{"),
        ("alien", None, "{}"),
        ("empty", "order", "{}"),
        echo("silent"),
        None,
    ]
    rows = [
        make_tool_call_row(0, *first_turn_calls),
        make_tool_call_row(5, echo("late", "fine"), echo("twice")),
        result(3, "silent", conv_id=2),
    ]
    rows += [result(7, call_id) for call_id, _, _ in first_turn_calls[:-2]] + [
        result(7, "late")
    ]
    linked_calls = link_tool_calls(
        make_log_df(spark, [*rows, result(6, "late", "sooner"), result(8, None)]), TOOLS
    ).collect()
    assert {row.call_id: (row.result, *row.problems) for row in linked_calls} == {
        "fine": ("done",),
        "x": ("done", "circular_reference"),
        "y": ("done", "circular_reference"),
        "early": ("done", "unresolved_reference"),
        "lost": ("done", "unresolved_reference"),
        "twice": ("done", "duplicate_id"),
        "broken": ("done", "arguments_not_json"),
        "alien": ("done", "unknown_tool"),
        "empty": ("done", "required:$.item"),
        "silent": (None, "no_result"),
        "late": ("sooner", "several_results"),
        None: (None, "missing_id", "no_result", "unknown_tool"),
    }
    assert len(linked_calls) == 13


def test_entire_arguments_string_must_be_valid_json(spark):
    valid_json = ["null", " 1e999 ", '"a]"', '{"a": []}']
    invalid_json = ["", '{"a": 1} {"b": 2}', "1, 2", "[1]]", '{"a": 1, "a": 2}']
    messages_df = make_log_df(
        spark,
        [
            make_tool_call_row(
                0, *((text, "echo", text) for text in valid_json + invalid_json)
            )
        ],
    )
    linked_calls = link_tool_calls(messages_df, TOOLS).collect()
    assert {
        row.call_id: json.loads(row.arguments)
        for row in linked_calls
        if "arguments_not_json" in row.problems
    } == {text: text for text in invalid_json}
    assert (
        len(
            json.loads(format_conversations(messages_df, TOOLS).first().json)[
                "messages"
            ][0]["tool_calls"]
        )
        == 9
    )


def test_preserves_edge_case_messages(spark):
    rows = [
        make_message_row(0, None, None, None),
        make_message_row(None, "user", "", None),
        result(0, "ghost"),
        make_message_row(1, "user", LONG_TEXT),
    ]
    rows += [
        make_tool_call_row(0, ("a", "echo", "{oops"), conv_id=2),
        make_tool_call_row(1, conv_id=2),
    ]
    unparsed_call = {
        "role": "assistant",
        "tool_calls": [{"id": "a", "name": "echo", "arguments": "{oops"}],
    }
    orphan_result = {"role": "tool", "tool_call_id": "ghost", "content": "done"}
    assert collect_sorted_rows(
        format_conversations(make_log_df(spark, rows), TOOLS),
        "conv_id",
        "json",
        "problems",
        "is_valid",
    ) == [
        (
            None,
            to_canonical_json({"role": "user", "content": ""}, {}),
            ["missing_role"],
            False,
        ),
        (
            1,
            to_canonical_json(orphan_result, {"role": "user", "content": LONG_TEXT}),
            ["orphan_result"],
            False,
        ),
        (
            2,
            to_canonical_json(unparsed_call, {"role": "assistant"}),
            ["arguments_not_json", "no_result"],
            False,
        ),
    ]


def test_splits_long_conversations_and_orders_tied_turns_deterministically(
    spark, as_if_large
):
    rows = (
        [make_message_row(n // 20, "user", str(n)) for n in range(45)]
        + [make_message_row(0, "user", "0")] * 30
        + [make_message_row(0, "user", "hi", 2)]
    )
    text_only_df = make_log_df(spark, rows).drop("tool_calls", "tool_call_id")
    parts = collect_sorted_rows(
        format_conversations(text_only_df, {}, part_messages=10),
        "conv_id",
        "part",
        "n_messages",
        "json",
    )
    assert [part[:3] for part in parts] == [
        (1, 0, 10),
        (1, 1, 10),
        (1, 2, 10),
        (1, 3, 10),
        (1, 4, 5),
        (2, 0, 1),
    ]
    unsplit_json = collect_sorted_rows(
        format_conversations(make_log_df(spark, rows[::-1]), {}), "conv_id", "json"
    )[0][1]
    assert unsplit_json == to_canonical_json(
        *(message for part in parts[:5] for message in json.loads(part[3])["messages"])
    )


def test_empty_log(spark):
    empty_df = make_log_df(spark, [])
    assert (
        format_conversations(empty_df, TOOLS).collect()
        == link_tool_calls(empty_df, TOOLS).collect()
        == []
    )
