"""All conversations in these tests are synthetic."""

import json

import pytest

from apklake.llm.json_documents import (
    to_canonical_json,
    check_schema,
    parse_json,
    iter_schema_violations,
)
from apklake.llm.tool_calls import link_tool_calls
from tests.llm.support import with_conflicting_columns

TOOLS = {
    "add": {
        "type": "object",
        "properties": {
            "terms": {"type": "array", "items": {"type": "number"}, "minItems": 1}
        },
        "required": ["terms"],
        "additionalProperties": False,
    },
    "ping": True,
}


def format_tool_call(
    call_id: str, *dependency_ids: str, name: str = "add", **overrides
) -> str:
    arguments = {
        "terms": [
            1.0,
            *({"$result": dependency_id} for dependency_id in dependency_ids),
        ],
        **overrides,
    }
    return f"<tool_call>{json.dumps({'name': name, 'id': call_id, 'arguments': arguments})}</tool_call>"


def format_tool_result(call_id: str, content: object = "done") -> str:
    return (
        f"<tool_result>{json.dumps({'id': call_id, 'content': content})}</tool_result>"
    )


def collect_linked_calls(spark, turns: list[tuple]) -> list[dict]:
    turns_df = spark.createDataFrame(
        turns, "conv_id long, turn long, role string, text string"
    )
    linked_df = link_tool_calls(
        with_conflicting_columns(turns_df, "step", "message", "place"), TOOLS
    )
    return linked_df.orderBy("conv_id", "turn", "tie", "step").toArrow().to_pylist()


def test_orders_calls_after_dependencies_and_results_after_calls(spark):
    turns = [
        (1, 0, "user", 'Sum "é"\n'),
        (1, 1, "tool", format_tool_result("b", {"z": 2.50, "a": None})),
        (
            1,
            2,
            "assistant",
            f"Wait. {format_tool_call('c', 'a', 'b')}{format_tool_call('b', 'a')}\n{format_tool_call('a')}",
        ),
        (1, 3, "user", "Well?"),
        (1, 4, "tool", format_tool_result("c") + format_tool_result("a")),
        (1, 5, "assistant", format_tool_call("d", "c")),
        (1, 6, "tool", format_tool_result("d", "</tool_result>")),
    ]
    rows = collect_linked_calls(spark, turns)
    assert [(row["turn"], row["call_id"]) for row in rows] == [
        *[(0, None), (2, None), (2, "a"), (2, "b"), (2, "c")],
        *[(3, None), (5, None), (5, "d")],
    ]
    assert all(row["is_valid"] for row in rows)
    assert rows[0]["message"] == '{"content":"Sum \\"é\\"\\n","role":"user"}'
    assert rows[1]["message"].startswith(
        '{"content":"Wait.","role":"assistant","tool_calls":[{"arguments":{"terms":[1]},"id":"a","name":"add"},'
    )
    assert [call["id"] for call in json.loads(rows[1]["message"])["tool_calls"]] == [
        "a",
        "b",
        "c",
    ]
    assert (
        rows[3]["message"]
        == '{"content":{"a":null,"z":2.5},"role":"tool","tool_call_id":"b"}'
    )


def test_reports_validation_errors_per_message(spark):
    call_with_string_args = '<tool_call>{"id": "a", "name": "add", "arguments": "{\\"terms\\": [2]}"}</tool_call>'
    cases = [
        (call_with_string_args, format_tool_result("a"), [[], []]),
        (
            format_tool_call("a", name="divide"),
            format_tool_result("a"),
            [["unknown_tool"], []],
        ),
        (
            format_tool_call("a", terms=["x"]),
            format_tool_result("a"),
            [["invalid_arguments $.terms[0] type"], []],
        ),
        (
            format_tool_call("a", extra=1),
            format_tool_result("a"),
            [["invalid_arguments $.extra not allowed"], []],
        ),
        (
            format_tool_call("a"),
            format_tool_result("b"),
            [["unanswered_call"], ["orphan_result"]],
        ),
        (
            format_tool_call("a") + format_tool_call("a"),
            format_tool_result("a") + format_tool_result("a", 2),
            [["duplicate_call"], [], ["duplicate_result"]],
        ),
        (
            format_tool_call("a", "b") + format_tool_call("b", "a"),
            format_tool_result("a") + format_tool_result("b"),
            [["dependency_cycle"], [], []],
        ),
        (
            format_tool_call("a", "nobody"),
            format_tool_result("a"),
            [["unknown_dependency"], []],
        ),
        (
            '<tool_call>{"id": 1}</tool_call><tool_call>{',
            "plain",
            [["malformed_call"], ["malformed_result"]],
        ),
    ]
    turns = [(conv_id, 0, "assistant", case[0]) for conv_id, case in enumerate(cases)]
    rows = collect_linked_calls(
        spark,
        turns + [(conv_id, 1, "tool", case[1]) for conv_id, case in enumerate(cases)],
    )
    for conv_id, (_, _, expected) in enumerate(cases):
        assert [
            row["problems"] for row in rows if row["conv_id"] == conv_id
        ] == expected


def test_call_cannot_depend_on_later_turn(spark):
    turns = [
        (1, 0, "assistant", format_tool_call("a", "b")),
        (1, 1, "assistant", format_tool_call("b")),
    ]
    rows = collect_linked_calls(
        spark,
        [*turns, (1, 2, "tool", format_tool_result("a") + format_tool_result("b"))],
    )
    assert [row["problems"] for row in rows] == [["unknown_dependency"], [], [], []]


def test_handles_edge_case_rows(spark):
    long_text = "word " * 400_000
    turns = [
        (None, None, "assistant", format_tool_call("a")),
        (None, 1, "tool", format_tool_result("a")),
        (1, 0, None, None),
        (1, 1, "user", long_text),
        (1, 1, "user", format_tool_call("quoted")),
    ]
    rows = collect_linked_calls(spark, turns * 2)
    assert [row["problems"] for row in rows] == [[], [], ["missing_role"], [], []]
    assert (rows[1]["turn"], rows[2]["message"]) == (None, '{"content":"","role":null}')
    assert {json.loads(row["message"])["content"] for row in rows[3:]} == {
        long_text,
        format_tool_call("quoted"),
    }
    assert collect_linked_calls(spark, []) == []


@pytest.mark.usefixtures("nothing_is_small")
def test_duplicate_call_ids_do_not_cause_join_fan_out(spark):
    turns = [
        (
            1,
            turn,
            *(
                ("tool", format_tool_result("a"))
                if turn % 2
                else ("assistant", format_tool_call("a"))
            ),
        )
        for turn in range(2000)
    ]
    assert [row["is_valid"] for row in collect_linked_calls(spark, turns)] == [
        True
    ] * 2 + [False] * 1998


@pytest.mark.parametrize(
    "text",
    ["NaN", "1e999", '{"a": 1, "a": 2}', '"\\ud800"', "[" * 100_000, "{} x"],
    ids=len,
)
def test_rejects_json_without_canonical_form(text):
    with pytest.raises(ValueError):
        parse_json(text)


def test_canonical_json_normalizes_equivalent_values():
    assert (
        to_canonical_json(parse_json('{ "b": [1.0, 1e2, -0.0, 0.10], "a": "\\u00e9" }'))
        == '{"a":"é","b":[1,100,0,0.1]}'
    )


@pytest.mark.parametrize(
    ("value", "schema", "broken"),
    [
        (True, {"type": "integer"}, ["$ type"]),
        (True, {"enum": [1]}, ["$ enum"]),
        (
            1,
            {"const": 1.0, "type": ["number", "null"], "exclusiveMinimum": 1},
            ["$ exclusiveMinimum"],
        ),
        (
            "ab",
            {"pattern": "^b", "maxLength": 1, "minimum": 5},
            ["$ maxLength", "$ pattern"],
        ),
        ({"a": {}}, {"additionalProperties": {"required": ["b"]}}, ["$.a required"]),
        (None, {"anyOf": [{"type": "string"}, {"type": "null"}]}, []),
        (1, {"anyOf": [{"type": "string"}, False]}, ["$ anyOf"]),
    ],
)
def test_reports_schema_violations(value, schema, broken):
    assert list(iter_schema_violations(value, schema, lambda _: False)) == broken


def test_rejects_schema_with_unsupported_keyword():
    with pytest.raises(ValueError, match="oneOf"):
        check_schema({"properties": {"a": {"items": {"oneOf": []}}}})
