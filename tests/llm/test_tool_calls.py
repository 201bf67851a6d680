"""Tests for tool call formatting. All conversations and tools are synthetic."""

import json
import random

from pyspark.sql.functions import lit, parse_json, sort_array

from claimloom.llm.json_schema import find_schema_violations
from claimloom.llm.tool_calls import format_messages
from tests.llm.corpus import (
    assert_no_python_udfs_or_cartesian,
    with_conflicting_columns,
)
from tests.support import make_df, get_physical_plan, collect_sorted_rows

TRIP_SCHEMA = {
    "type": "object",
    "required": ["city"],
    "additionalProperties": False,
    "properties": {
        "city": {"type": "string", "minLength": 2},
        "days": {"type": ["integer", "null"], "minimum": 1, "maximum": 9},
        "unit": {"enum": ["C", 1, None]},
        "stops": {
            "type": "array",
            "maxItems": 2,
            "items": {"required": ["at"], "properties": {"at": {"items": {}}}},
        },
    },
}
TOOLS = [
    ("trip", json.dumps(TRIP_SCHEMA)),
    ("trip", json.dumps(TRIP_SCHEMA)),
    ("any", None),
    (None, "{}"),
]


def make_tool_call(call_id, *depends_on, name="any", **extra_fields):
    return f"<tool_call>{json.dumps({'name': name, 'id': call_id, 'depends_on': depends_on, **extra_fields})}</tool_call>"


def result(call_id, content="ok"):
    return f"<tool_result>\n{json.dumps({'id': call_id, 'content': content})}\n</tool_result>"


def format_turns(spark, turns, tools=TOOLS):
    return format_messages(
        with_conflicting_columns(
            make_df(spark, "conv_id long, turn long, role string, text string", turns)
        ),
        with_conflicting_columns(
            make_df(spark, "name string, parameters string", tools)
        ),
    )


def to_canonical_json(value):
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def test_schema_violations(spark):
    cases = {
        '{"city": "Oslo", "days": 2.0, "unit": null, "stops": [{"at": []}]}': [],
        '{"city": "Oslo", "days": null, "unit": 1}': [],
        '{"days": 1.5, "unit": "1"}': [
            "$.city: missing",
            "$.days: wrong type",
            "$.unit: not one of the choices",
        ],
        '{"city": 12, "days": "3", "pet": 0}': [
            "$.city: wrong type",
            "$.days: wrong type",
            "$.pet: not allowed",
        ],
        '{"city": "Å", "days": 10}': ["$.city: wrong length", "$.days: out of range"],
        '{"city": null, "stops": [1, 2, {}]}': [
            "$.city: wrong type",
            "$.stops: wrong number of items",
            "$.stops[2].at: missing",
        ],
        '{"city": "Oslo", "stops": [{"at": [1]}]}': [
            "$.stops[0].at: too deep to check"
        ],
        "[]": ["$: wrong type"],
    }
    violations = find_schema_violations(
        parse_json("value"), parse_json(lit(json.dumps(TRIP_SCHEMA))), lit("$"), depth=3
    )
    values_df = make_df(spark, "value string", [(value,) for value in cases])
    assert (
        dict(
            collect_sorted_rows(
                values_df.select("value", sort_array(violations).alias("found"))
            )
        )
        == cases
    )


def test_calls_are_linked_ordered_and_serialized(spark):
    arguments_json = '{ "stops": [{"z": "é\\n", "at": 1.50}],  "city": "Oslo" }'
    turns = [
        (1, 0, "user", 'Say "hi"\n<tool_call>{}</tool_call>'),
        (
            1,
            1,
            "assistant",
            f"Wait.\n{make_tool_call('b', 'a', 'a')}\n{make_tool_call('a', name='trip', arguments=arguments_json)}",
        ),
        (1, 2, "tool", result("b", {"y": None, "x": [1]}) + result("a")),
    ]
    arguments = {"city": "Oslo", "stops": [{"at": 1.5, "z": "é\n"}]}
    expected_calls = [
        {"id": "a", "name": "trip", "arguments": arguments, "result_turn": 2},
        {
            "id": "b",
            "name": "any",
            "arguments": {},
            "result_turn": 2,
            "depends_on": ["a"],
        },
    ]
    expected_results = [
        {"id": "a", "name": "trip", "content": "ok"},
        {"id": "b", "name": "any", "content": {"x": [1], "y": None}},
    ]
    messages_df = format_turns(spark, turns)
    assert collect_sorted_rows(messages_df.drop("conv_id", "role")) == [
        (0, to_canonical_json({"role": "user", "content": turns[0][3]}), 0, 0, []),
        (
            1,
            to_canonical_json(
                {"role": "assistant", "content": "Wait.", "tool_calls": expected_calls}
            ),
            2,
            0,
            [],
        ),
        (
            2,
            to_canonical_json(
                {"role": "tool", "content": "", "tool_results": expected_results}
            ),
            0,
            2,
            [],
        ),
    ]
    assert "ShuffledHashJoin" in get_physical_plan(messages_df)
    assert_no_python_udfs_or_cartesian(messages_df)


def test_validation_errors_and_edge_case_rows(spark):
    cases = [
        (
            (
                1,
                1,
                "assistant",
                make_tool_call("a") + make_tool_call("b", "c") + make_tool_call(None),
            ),
            ["b: no result", "b: unmet dependency c", "no id"],
        ),
        (
            (1, 2, "tool", result("a") + result("c") + result("d")),
            ["c: result before its call", "d: no call"],
        ),
        (
            (
                1,
                3,
                "assistant",
                make_tool_call("a") + make_tool_call("c", "a", name="x"),
            ),
            ["a: id used before", "c: unknown tool"],
        ),
        (
            (2, 1, "assistant", make_tool_call("a", "b") + make_tool_call("b", "a")),
            ["a: circular dependency", "b: circular dependency"],
        ),
        (
            (
                2,
                2,
                "assistant",
                make_tool_call("c", name="trip") + "<tool_call>{} oops</tool_call>",
            ),
            ["c: $.city: missing", "not a JSON object"],
        ),
        (
            (2, 3, "assistant", make_tool_call("d", arguments="oops")),
            ["d: arguments are not an object"],
        ),
        ((2, 4, "tool", "".join(map(result, "abcdd"))), ["d: id used before"]),
        ((None, None, "assistant", make_tool_call("a") + "long " * 200_000), []),
        ((None, 1, "tool", result("a")), []),
        ((None, 1, "tool", result("a")), []),
        ((3, 1, None, make_tool_call("a")), []),
        ((3, 2, "assistant", None), []),
        ((3, 3, "tool", "</tool_result><tool_result>"), []),
    ]
    rows = format_turns(spark, [turn for turn, _ in cases]).collect()
    assert len(rows) == len(cases)
    assert {(row.conv_id, row.turn): row.errors for row in rows} == {
        turn[:2]: errors for turn, errors in cases
    }
    messages = {(row.conv_id, row.turn): json.loads(row.message) for row in rows}
    assert all(
        row.message == to_canonical_json(json.loads(row.message)) for row in rows
    )
    assert messages[2, 2]["tool_calls"][1] == {"raw": "{} oops"}
    assert (
        len(messages[None, None]["content"]) == 999_999
        and messages[3, 2]["content"] == ""
    )


def test_random_dependencies_in_long_conversation_are_topologically_sorted(
    spark, without_broadcasts
):
    rng = random.Random(0)
    turns = []
    generated_ids = []
    for turn in range(0, 200, 2):
        calls_by_id = {}
        for call_id in (f"{turn}-{step}" for step in range(rng.randint(1, 7))):
            calls_by_id[call_id] = make_tool_call(
                call_id,
                *(prior_id for prior_id in generated_ids[-8:] if rng.random() < 0.3),
            )
            generated_ids.append(call_id)
        shuffled_ids = rng.sample(list(calls_by_id), len(calls_by_id))
        turns.append(
            (1, turn, "assistant", "".join(map(calls_by_id.get, shuffled_ids)))
        )
        turns.append(
            (1, turn + 1, "tool", "".join(map(result, reversed(shuffled_ids))))
        )
    call_ids, result_ids = [], []
    for _, message, errors in collect_sorted_rows(
        format_turns(spark, turns), "turn", "message", "errors"
    ):
        assert errors == []
        result_ids += [
            entry["id"] for entry in json.loads(message).get("tool_results", [])
        ]
        for entry in json.loads(message).get("tool_calls", []):
            assert set(entry.get("depends_on", [])) <= set(call_ids)
            call_ids.append(entry["id"])
    assert result_ids == call_ids and sorted(call_ids) == sorted(generated_ids)


def test_topological_sort_is_stable_and_handles_long_reversed_chain(spark):
    chain = [f"c{i}" for i in range(1500)]
    reversed_calls = "".join(
        make_tool_call(chain[i], *chain[i - 1 : i]) for i in reversed(range(len(chain)))
    )
    texts = [
        make_tool_call("a") + make_tool_call("b", "a") + make_tool_call("c"),
        make_tool_call("a", "b") + make_tool_call("b") + make_tool_call("c"),
        reversed_calls,
    ]
    messages_df = format_turns(
        spark, [(conv_id, 0, "assistant", text) for conv_id, text in enumerate(texts)]
    )
    parsed = [
        json.loads(message)["tool_calls"]
        for _, message in collect_sorted_rows(messages_df, "conv_id", "message")
    ]
    assert [[entry["id"] for entry in calls] for calls in parsed] == [
        ["a", "b", "c"],
        ["b", "a", "c"],
        chain,
    ]


def test_empty_tables(spark):
    assert format_turns(spark, []).collect() == []
    no_tools_df = format_turns(
        spark, [(1, 1, "assistant", make_tool_call("a"))], tools=[]
    )
    assert collect_sorted_rows(no_tools_df, "errors") == [
        (["a: no result", "a: unknown tool"],)
    ]
