"""Test tool call linking, ordering, validation and serialization. All conversation turns are synthetic."""

import json

from pyspark.sql import functions as F

from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import table, with_clashing_columns
from tillhouse.llm.json_schema import find_schema_violations
from tillhouse.llm.tool_calls import (
    TOOL_CALLS_TYPE,
    format_conversations,
    link_tool_calls,
    create_tools_df,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
MESSAGES_SCHEMA = f"{TURNS_SCHEMA}, tool_calls {TOOL_CALLS_TYPE}, tool_call_id string"
TOOLS = {"add": {"properties": {"a": {"type": "integer"}}}}


def make_tool_call(call_id, *depends_on, name="add", arguments="{}"):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on),
    }


def make_assistant_message(turn, *calls, conv_id=1):
    return conv_id, turn, "assistant", None, list(calls), None


def result(turn, call_id, text="ok", conv_id=1):
    return conv_id, turn, "tool", text, None, call_id


def collect_linked_items(spark, messages):
    df = link_tool_calls(
        table(spark, messages, MESSAGES_SCHEMA), create_tools_df(spark, TOOLS)
    )
    return [
        (kind, json.loads(text).get("id"), *errors)
        for _, _, kind, text, errors in sorted(collect_rows(df))
    ]


def test_serializes_conversation_to_canonical_json(spark):
    messages = [
        result(0, "x", '{"sum": 3.50, "exact" : true}'),
        (1, 1, "user", 'Add "1" and é\n', None, None),
        make_assistant_message(
            2, make_tool_call("x", arguments='{ "b": [2.5, null],\n "a": 1 }')
        ),
    ]
    expected = [
        {"content": 'Add "1" and é\n', "role": "user", "type": "message"},
        {"content": "", "role": "assistant", "type": "message"},
        {
            "arguments": {"a": 1, "b": [2.5, None]},
            "id": "x",
            "name": "add",
            "type": "tool_call",
        },
        {
            "content": {"exact": True, "sum": 3.5},
            "id": "x",
            "name": "add",
            "type": "tool_result",
        },
    ]
    expected_json = json.dumps(
        expected, sort_keys=True, separators=(",", ":"), ensure_ascii=False
    )
    df = with_clashing_columns(table(spark, messages * 2, MESSAGES_SCHEMA))
    assert_rows(
        format_conversations(df, create_tools_df(spark, TOOLS)),
        [(1, 0, 4, 1, True, "", expected_json)],
    )


def test_serialization_preserves_numbers_and_brackets(spark):
    numbers = f'{{"a":{"1234567" * 7},"b":[1e400,0.{"3" * 45}],"c":"1e5"}}'
    messages = [
        make_assistant_message(
            0, make_tool_call("[x]", arguments=numbers.replace(":", " : "))
        ),
        result(1, "[x]", numbers),
    ]
    messages += [
        make_assistant_message(2, make_tool_call("y", arguments=None)),
        result(3, "y", "[1e400]"),
    ]
    items_df = link_tool_calls(
        table(spark, messages, MESSAGES_SCHEMA), create_tools_df(spark, TOOLS)
    )
    expected = [
        f'{{"arguments":{numbers},"id":"[x]","name":"add","type":"tool_call"}}',
        f'{{"content":{numbers},"id":"[x]","name":"add","type":"tool_result"}}',
        '{"id":"y","name":"add","type":"tool_call"}',
        '{"content":"[1e400]","id":"y","name":"add","type":"tool_result"}',
    ]
    assert_rows(items_df.where("type != 'message'").select("json"), list(zip(expected)))


def test_orders_calls_after_their_dependencies(spark):
    messages = [
        make_assistant_message(
            0,
            make_tool_call("d", "b", "c"),
            make_tool_call("c", "a"),
            make_tool_call("b", "a"),
            make_tool_call("a"),
        ),
        make_assistant_message(9, make_tool_call("e", "d")),
    ]
    messages += [result(turn, call_id) for turn, call_id in enumerate("edcba", 1)]
    pairs = [[("tool_call", call_id), ("tool_result", call_id)] for call_id in "acbde"]
    assert collect_linked_items(spark, messages) == [
        ("message", None),
        *sum(pairs[:4], []),
        ("message", None),
        *pairs[4],
    ]


def test_reports_all_validation_errors_without_dropping_items(spark):
    first_calls = (
        make_tool_call("p", "q"),
        make_tool_call("q", "p"),
        None,
        make_tool_call("a", "late", name="nope"),
        make_tool_call(None, arguments='{"a": 1} x'),
    )
    messages = [
        make_assistant_message(0, *first_calls),
        make_assistant_message(
            5,
            make_tool_call("a"),
            make_tool_call("late", "never", None, arguments='{"a": "1"}'),
        ),
    ]
    messages += [
        result(1, "a"),
        result(2, "a"),
        result(3, "z"),
        result(4, None),
        result(0, "p", conv_id=2),
    ]
    messages += [(1, None, None, None, None, None)]
    assert collect_linked_items(spark, messages) == [
        ("message", None),
        ("tool_call", "a", "unknown_tool", "unmet_dependency"),
        ("tool_result", "a"),
        ("tool_result", "a", "repeated_result"),
        ("tool_call", None, "bad_arguments", "no_result"),
        ("tool_call", "p", "no_result", "cycle"),
        ("tool_call", "q", "no_result", "cycle"),
        ("tool_result", "z", "no_call"),
        ("tool_result", None, "no_call"),
        ("message", None),
        ("tool_call", "a", "repeated_id"),
        ("tool_call", "late", "no_result", "unmet_dependency", "wrong_type $.a"),
        ("message", None, "unknown_role"),
        ("tool_result", "p", "no_call"),
    ]


def test_validates_nested_schemas(spark):
    row_schema = {
        "properties": {"n": {"type": ["integer", "null"], "minimum": 1, "maximum": 5}},
        "required": ["n"],
    }
    schema = {
        "type": "object",
        "properties": {
            "rows": {"type": "array", "items": row_schema},
            "mode": {"enum": ["a", 1, None]},
            "x": {"type": "number"},
        },
        "additionalProperties": False,
    }
    cases = {
        '{"rows": [{"n": 1}, {"n": 5.0, "more": 0}, {"n": null}], "mode": null, "x": 2}': (),
        '{"rows": [{"n": 0}, {"n": 6}]}': (
            "above_maximum $.rows[1].n",
            "below_minimum $.rows[0].n",
        ),
        '{"rows": [{"n": 1.5}, {}]}': ("missing $.rows[1].n", "wrong_type $.rows[0].n"),
        '{"mode": "1", "y": 1}': ("not_in_enum $.mode", "unexpected $.y"),
        '{"rows": {}, "x": null}': ("wrong_type $.rows", "wrong_type $.x"),
        "[]": ("wrong_type $",),
    }
    violations = find_schema_violations(
        F.parse_json("value"), F.parse_json(F.lit(json.dumps(schema)))
    )
    assert_rows(
        table(spark, zip(cases), "value string").select("value", violations),
        list(cases.items()),
    )


def test_validates_schema_bounds_combinators_and_refs(spark):
    tree = {
        "type": "object",
        "properties": {"n": {"const": 1}, "kids": {"items": {"$ref": "#/$defs/tree"}}},
    }
    nullable_tree = {
        "anyOf": [{"$ref": "#/$defs/tree"}, {"type": "null"}],
        "$defs": {"tree": tree},
    }
    pair = {"prefixItems": [{"type": "string"}, {"multipleOf": 0.1}], "items": False}
    cases = [
        (nullable_tree, None),
        (nullable_tree, 3, "wrong_type $"),
        (
            nullable_tree,
            {"kids": [{"n": 1.0}, {"kids": [{"n": 2}]}]},
            "not_the_constant $.kids[1].kids[0].n",
        ),
        ({"oneOf": [{"minimum": 5}, {"maximum": 1}]}, 0),
        (
            {
                "allOf": [
                    {"$ref": "#"},
                    {"$ref": "#"},
                    {"$ref": "elsewhere"},
                    {"maxLength": 1},
                ]
            },
            "ab",
            "too_long $",
        ),
        (
            {
                "$ref": "#/definitions/big",
                "definitions": {"big": {"exclusiveMinimum": 9}},
            },
            9,
            "below_minimum $",
        ),
        ({"exclusiveMaximum": 9}, 9, "above_maximum $"),
        ({"maximum": 9, "exclusiveMaximum": True}, 5),
        ({"minLength": 2, "maxLength": 2, "minItems": 3, "minimum": 99}, "é🙂"),
        ({"minLength": 5, "minItems": 1, "uniqueItems": True, "required": ["a"]}, 12),
        (
            {"minItems": 3, "uniqueItems": True},
            [{"a": 1, "b": 2}, {"b": 2, "a": 1}],
            "repeated_item $",
            "too_short $",
        ),
        ({"maxItems": 1, "uniqueItems": True}, [1, "1"], "too_long $"),
        (pair, ["a", 0.3]),
        (
            pair,
            [1, 0.35, None],
            "not_a_multiple $[1]",
            "unexpected $[2]",
            "wrong_type $[0]",
        ),
        (
            {"properties": {"a": {}}, "additionalProperties": {"const": None}},
            {"a": 1, "b": 1},
            "not_the_constant $.b",
        ),
        ({"patternProperties": {"^x": {}}, "additionalProperties": False}, {"x1": 1}),
    ]
    rows = [
        (json.dumps(schema), json.dumps(value), tuple(violations))
        for schema, value, *violations in cases
    ]
    violations = find_schema_violations(F.parse_json("value"), F.parse_json("schema"))
    assert_rows(
        table(spark, rows, "schema string, value string").select("*", violations), rows
    )


def test_splits_hot_key_conversation_into_ordered_parts(spark, small_hot_keys):
    turns = [
        (None, turn // 2, ("system", "user")[turn % 2], str(turn))
        for turn in reversed(range(250))
    ]
    turns += [(7, 0, "user", "long " * 400_000)]
    parts_df = format_conversations(
        table(spark, turns, TURNS_SCHEMA), create_tools_df(spark, {}), part_items=100
    )
    contents = {
        row[:2]: [item["content"] for item in json.loads(row[-1])]
        for row in collect_rows(parts_df)
    }
    expected = {
        (None, part): list(map(str, range(250)))[100 * part : 100 * part + 100]
        for part in range(3)
    }
    assert contents == {**expected, (7, 0): [turns[-1][3]]}


def test_empty_input(spark):
    assert_rows(
        format_conversations(
            table(spark, [], MESSAGES_SCHEMA), create_tools_df(spark, TOOLS)
        ),
        [],
    )
