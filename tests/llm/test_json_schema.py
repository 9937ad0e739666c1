"""Test JSON Schema bounds, composition keywords and references with valid and invalid values."""

import json

import pytest
from pyspark.sql import functions as F

from pairsignal.llm import chat

OPTIONAL_PLACE_SCHEMA = {
    "$defs": {
        "a/b": {
            "type": "object",
            "required": ["lat"],
            "properties": {"lat": {"maximum": 90}},
        }
    },
    "properties": {
        "at": {"anyOf": [{"$ref": "#/$defs/a~1b"}, {"type": "null"}]},
        "to": {"$ref": "#/$defs/a~1b"},
    },
}
CASES = [
    ({"const": {"a": 1, "b": None}}, {"b": None, "a": 1.0}, []),
    ({"const": None}, 0, ["$: const"]),
    ({"exclusiveMinimum": 0, "exclusiveMaximum": 1}, 0, ["$: exclusiveMinimum"]),
    ({"exclusiveMinimum": 0, "exclusiveMaximum": 1}, 1, ["$: exclusiveMaximum"]),
    ({"exclusiveMinimum": 0}, "-1", []),
    ({"multipleOf": 0.01}, 19.99, []),
    ({"multipleOf": 2}, 1_000_000_000_001, ["$: multipleOf"]),
    ({"multipleOf": 0}, 3, []),
    ({"uniqueItems": True}, [1, "1", [1]], []),
    ({"uniqueItems": True}, [{"a": 1, "b": 2}, {"b": 2, "a": 1}], ["$: uniqueItems"]),
    ({"uniqueItems": False}, [1, 1], []),
    ({"minProperties": 1}, {}, ["$: minProperties"]),
    ({"maxProperties": 1}, {"a": 1, "b": 2}, ["$: maxProperties"]),
    ({"allOf": [{"minimum": 2}, {"type": "string"}]}, 1, ["$: minimum", "$: type"]),
    ({"oneOf": [{"minimum": 2}, {"multipleOf": 2}]}, 3, []),
    ({"oneOf": [{"minimum": 2}, {"multipleOf": 2}]}, 4, ["$: oneOf"]),
    ({"oneOf": [{"minimum": 2}, {"multipleOf": 2}]}, 1, ["$: oneOf"]),
    ({"not": {"type": "string"}}, 1, []),
    ({"not": {"type": "string"}}, "a", ["$: not"]),
    (OPTIONAL_PLACE_SCHEMA, {"at": None, "to": {"lat": 1}}, []),
    (OPTIONAL_PLACE_SCHEMA, {"at": {"lat": 1}}, []),
    (
        OPTIONAL_PLACE_SCHEMA,
        {"at": {"lat": 91}, "to": {"lat": 91}},
        ["$.at: anyOf", "$.to.lat: maximum"],
    ),
    (
        {"items": {"$ref": "#"}, "maximum": 1},
        [[[[[1, 2]]], []], 3],
        ["$[0][0][0][0][1]: maximum", "$[1]: maximum"],
    ),
    (
        {"items": {"anyOf": [{"const": 0}, {"const": 1}]}},
        [0, 1] * 5000 + [2],
        ["$[10000]: anyOf"],
    ),
    ({"$ref": "#"}, 1, ["$: too deep"]),
    ({"$ref": "#/nowhere"}, 1, ["$: unchecked $ref"]),
    ({"$ref": "other.json"}, 1, ["$: unchecked $ref"]),
    ({"not": {"pattern": "("}}, "a", ["$: unchecked pattern"]),
    (
        {"title": "Notes only", "format": "date", "properties": {"pattern": True}},
        {"pattern": "a"},
        [],
    ),
    (True, 1, []),
    (False, 1, ["$: not allowed"]),
]


@pytest.fixture(scope="module")
def found(spark):
    rows = [(json.dumps(schema), json.dumps(value)) for schema, value, _ in CASES]
    cases_df = spark.createDataFrame(rows, "schema string, value string")
    return [
        row[0]
        for row in cases_df.select(
            chat.violations(F.parse_json("value"), F.parse_json("schema"))
        ).collect()
    ]


@pytest.mark.parametrize("number", range(len(CASES)))
def test_reports_expected_schema_violations(found, number):
    assert found[number] == CASES[number][2]
