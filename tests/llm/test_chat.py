"""Tests for tool call linking, ordering, validation and canonical JSON. All chat turns here are synthetic."""

import json
import random
import re
from graphlib import TopologicalSorter

import pytest
from pyspark.sql import functions as F

from pairsignal.llm import chat
from tests.llm.corpus import get_physical_plan, with_conflicting_columns

MESSAGE_SCHEMA = "conv_id long, turn long, role string, text string"
WEATHER_TOOL_SCHEMA = {
    "type": "object",
    "properties": {
        "city": {"type": "string", "minLength": 1, "maxLength": 9},
        "days": {"type": "integer", "minimum": 1, "maximum": 7},
        "unit": {"enum": ["C", "F", None]},
        "spots": {
            "type": ["array", "null"],
            "minItems": 1,
            "maxItems": 2,
            "items": {"required": ["lat"]},
        },
    },
    "required": ["city"],
    "additionalProperties": False,
}


def make_tool_call(call_id, *depends_on, name="echo", arguments=None):
    body = {
        "name": name,
        "id": call_id,
        "depends_on": depends_on,
        "arguments": arguments or {},
    }
    return f"<tool_call>{json.dumps(body, indent=1)}</tool_call>"


def result(call_id, content="ok"):
    return f"<tool_response>{json.dumps({'id': call_id, 'content': content})}</tool_response>"


def random_graph(seed: int, size: int) -> dict[str, list[str]]:
    rng = random.Random(seed)
    call_ids = [f"c{i}" for i in range(size)]
    dependencies = {
        call_id: rng.sample(call_ids[:i], min(i, rng.randrange(3)))
        for i, call_id in enumerate(call_ids)
    }
    return dict(rng.sample(sorted(dependencies.items()), size))


GRAPHS = {100 + seed: random_graph(seed, size) for seed, size in enumerate((2, 9, 300))}
WEATHER_ARGUMENTS = {"spots": [{"lon": 2.5, "lat": 1}], "city": "Zürich"}
ROWS = [
    (1, 0, "user", "Weather?"),
    (
        1,
        1,
        "assistant",
        "Looking."
        + make_tool_call("b", "a")
        + make_tool_call("a", name="weather", arguments=WEATHER_ARGUMENTS),
    ),
    (1, 2, "tool", result("b")),
    (1, 2, "tool", result("b")),
    (1, 3, "tool", result("a", {"z": [1, None], "m": "é\n"})),
    (
        1,
        4,
        "assistant",
        make_tool_call(
            "c", "a", name="weather", arguments=json.dumps(WEATHER_ARGUMENTS)
        ),
    ),
    (1, 5, "user", result("c") + "Thanks"),
    (2, 0, "tool", result("early") + result("stray")),
    (
        2,
        1,
        "assistant",
        make_tool_call("early")
        + make_tool_call("x", "y")
        + make_tool_call("y", "x")
        + make_tool_call("z", "later", "never")
        + make_tool_call(None),
    ),
    (2, 2, "tool", result("x") + result("y") + result("z") + result("z", "again")),
    (
        2,
        3,
        "assistant",
        make_tool_call("later", name="nope")
        + make_tool_call("z", name="weather")
        + "<tool_call>{broken",
    ),
    (None, None, None, None),
    (None, 1, "assistant", make_tool_call("a")),
    (None, 2, None, result("a", "long " * 200_000)),
    (3, 0, "user", ""),
    *(
        (
            conv_id,
            0,
            "assistant",
            "".join(make_tool_call(call_id, *deps) for call_id, deps in graph.items()),
        )
        for conv_id, graph in GRAPHS.items()
    ),
]


@pytest.fixture(scope="module")
def tools(spark):
    schemas = [("weather", json.dumps(WEATHER_TOOL_SCHEMA)), ("echo", None)]
    return spark.createDataFrame(schemas * 2, "name string, parameters string")


@pytest.fixture(scope="module")
def events(spark, tools):
    linked_df = chat.link_tool_calls(
        with_conflicting_columns(spark.createDataFrame(ROWS, MESSAGE_SCHEMA)), tools
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(linked_df))
    return linked_df.orderBy("conv_id", "turn", "step").collect()


def test_results_follow_their_calls_as_canonical_json(events):
    expected = [
        {"type": "message", "role": "user", "content": "Weather?"},
        {"type": "message", "role": "assistant", "content": "Looking."},
        {
            "type": "tool_call",
            "id": "a",
            "name": "weather",
            "arguments": WEATHER_ARGUMENTS,
        },
        {
            "type": "tool_result",
            "id": "a",
            "name": "weather",
            "content": {"z": [1, None], "m": "é\n"},
        },
        {
            "type": "tool_call",
            "id": "b",
            "name": "echo",
            "arguments": {},
            "depends_on": ["a"],
        },
        {"type": "tool_result", "id": "b", "name": "echo", "content": "ok"},
        {
            "type": "tool_call",
            "id": "c",
            "name": "weather",
            "arguments": WEATHER_ARGUMENTS,
            "depends_on": ["a"],
        },
        {"type": "tool_result", "id": "c", "name": "weather", "content": "ok"},
        {"type": "message", "role": "user", "content": "Thanks"},
    ]
    canonical = [
        json.dumps(event, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
        for event in expected
    ]
    assert [(row.json, row.problems) for row in events if row.conv_id == 1] == [
        (text, []) for text in canonical
    ]


def test_reports_all_validation_errors_without_dropping_events(events):
    assert [
        (row.kind, row.call_id, *row.problems) for row in events if row.conv_id == 2
    ] == [
        ("tool_result", "stray", "no call"),
        ("tool_call", "early"),
        ("tool_result", "early", "result before call"),
        ("tool_call", "z", "unmet dependency: later", "unmet dependency: never"),
        ("tool_result", "z"),
        ("tool_call", None, "no id"),
        ("tool_call", "x", "dependency cycle"),
        ("tool_result", "x"),
        ("tool_call", "y", "dependency cycle"),
        ("tool_result", "y"),
        ("tool_result", "z", "repeated id"),
        ("tool_call", "later", "unknown tool", "no result"),
        ("tool_call", "z", "repeated id", "$.city: required"),
        ("tool_call", None, "malformed"),
    ]


def test_handles_null_empty_and_very_long_messages(events):
    null_message, tool_call, tool_result = [
        row for row in events if row.conv_id is None
    ]
    assert (null_message.turn, null_message.json) == (
        None,
        '{"content":"","type":"message"}',
    )
    assert (
        tool_call.problems == tool_result.problems == []
        and json.loads(tool_result.json)["content"] == "long " * 200_000
    )
    assert [row.json for row in events if row.conv_id == 3] == [
        '{"content":"","role":"user","type":"message"}'
    ]


@pytest.mark.parametrize("conv_id", GRAPHS)
def test_calls_are_in_topological_order(events, conv_id):
    graph, levels = GRAPHS[conv_id], {}
    for call_id in TopologicalSorter(graph).static_order():
        levels[call_id] = max(
            (levels[dependency] + 1 for dependency in graph[call_id]), default=0
        )
    expected = [(call_id, levels[call_id]) for call_id in sorted(graph, key=levels.get)]
    assert [
        (row.call_id, row.level) for row in events if row.conv_id == conv_id
    ] == expected


@pytest.mark.parametrize("join_method", ["shuffled"], indirect=True)
def test_salted_joins_give_the_same_events(spark, tools, events, join_method):
    linked_df = chat.link_tool_calls(spark.createDataFrame(ROWS, MESSAGE_SCHEMA), tools)
    assert linked_df.orderBy("conv_id", "turn", "step").collect() == events


@pytest.mark.parametrize("join_method", ["shuffled"], indirect=True)
def test_shared_dependency_is_unmet_only_in_earlier_turns(spark, tools, join_method):
    rows = [
        (
            1,
            turn,
            "assistant",
            make_tool_call("hub") if turn == 100 else make_tool_call(f"c{turn}", "hub"),
        )
        for turn in range(300)
    ]
    linked_rows = chat.link_tool_calls(
        spark.createDataFrame(rows, MESSAGE_SCHEMA), tools
    ).collect()
    assert len(linked_rows) == 300
    assert sorted(
        row.turn for row in linked_rows if "unmet dependency: hub" in row.problems
    ) == list(range(100))


def test_empty_input_produces_no_events(spark, tools):
    assert (
        chat.link_tool_calls(
            spark.createDataFrame([], MESSAGE_SCHEMA), tools.limit(0)
        ).count()
        == 0
    )


def test_validates_each_json_schema_keyword(spark):
    cases = [
        ({"city": "a", "days": 7.0, "unit": None, "spots": None}, []),
        ([], ["$: type"]),
        ({"days": "3"}, ["$.city: required", "$.days: type"]),
        (
            {"city": "", "days": 0.5},
            ["$.city: minLength", "$.days: type", "$.days: minimum"],
        ),
        (
            {"city": "0123456789", "days": 8, "unit": "K"},
            ["$.city: maxLength", "$.days: maximum", "$.unit: enum"],
        ),
        (
            {"city": None, "extra": 1, "spots": []},
            ["$.city: type", "$.extra: not allowed", "$.spots: minItems"],
        ),
        (
            {"city": "a", "spots": [{"lat": 1}, {}, 3]},
            ["$.spots: maxItems", "$.spots[1].lat: required"],
        ),
    ]
    values_df = spark.createDataFrame(
        [(json.dumps(value),) for value, _ in cases], "value string"
    )
    value = F.parse_json("value")
    schema = F.parse_json(F.lit(json.dumps(WEATHER_TOOL_SCHEMA)))
    actual = values_df.select(
        chat.violations(value, schema), chat.violations(value, schema, max_depth=1)
    ).collect()
    assert [violations for violations, _ in actual] == [
        expected for _, expected in cases
    ]
    assert "$.spots[0]: too deep" in actual[-1][1]
