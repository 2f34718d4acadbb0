"""Test linking, ordering, validation and canonical serialization of tool calls and results.

All conversations and tools here are synthetic test data.
"""

import json
import random

import pytest
from pyspark.sql import functions as F

from tests.building import frame
from tests.comparing import assert_rows
from tests.llm.corpora import with_conflicting_columns
from tickloom.functions.parsing import parse_json
from tickloom.llm.json_schema import canonical_json, find_violations
from tickloom.llm.tool_calls import TOOL_CALLS_TYPE, link_tool_calls, build_transcripts

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
TOOLS = {
    "add": {
        "type": "object",
        "properties": {"n": {"type": "integer"}},
        "required": ["n"],
    }
}


def log(rows):
    return frame(
        f"{TURN_SCHEMA}, tool_calls {TOOL_CALLS_TYPE}, tool_call_id string", rows
    )


def make_tool_call(call_id, *depends_on, name="add", arguments='{"n": 1}'):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on) or None,
    }


def make_assistant_turn(turn, *calls, conv_id=1):
    return conv_id, turn, "assistant", "One moment.", list(calls), None


def make_tool_result(turn, call_id, text="2", conv_id=1):
    return conv_id, turn, "tool", text, None, call_id


def test_orders_calls_after_dependencies_and_results_after_calls():
    non_canonical_json = '{ "z": {"y": 1.50, "x": "\\u00e9"}, "n": 2 }'
    rows = [
        make_assistant_turn(
            1,
            make_tool_call("b", "a", arguments=non_canonical_json),
            make_tool_call("a"),
        ),
        make_tool_result(2, "b", "second"),
        (1, 3, "user", 'Still "there"?\n', None, None),
        make_tool_result(4, "a", "first"),
    ]
    first_call = {"arguments": {"n": 1}, "depends_on": [], "id": "a"}
    second_call = {
        "arguments": {"n": 2, "z": {"x": "é", "y": 1.5}},
        "depends_on": ["a"],
        "id": "b",
    }
    expected = [
        {"type": "message", "role": "assistant", "content": "One moment."},
        {"type": "tool_call", "name": "add", **first_call},
        {"type": "tool_result", "id": "a", "content": "first"},
        {"type": "tool_call", "name": "add", **second_call},
        {"type": "tool_result", "id": "b", "content": "second"},
        {"type": "message", "role": "user", "content": 'Still "there"?\n'},
    ]
    parts = [
        json.dumps(part, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
        for part in (expected[:4], expected[4:])
    ]
    events = link_tool_calls(
        with_conflicting_columns(log(rows + rows), "position", "step", "call_id"), TOOLS
    )
    assert_rows(
        build_transcripts(events, max_events=4),
        [(1, 0, parts[0], 0), (1, 1, parts[1], 0)],
    )
    assert "Python" not in events._jdf.queryExecution().executedPlan().toString()


def test_invalid_events_are_flagged_not_dropped():
    rows = [
        make_assistant_turn(
            1,
            make_tool_call("x", "y"),
            make_tool_call("y", "x"),
            make_tool_call("a", "later", None),
            None,
        ),
        make_assistant_turn(
            2,
            make_tool_call("a", name="nope"),
            make_tool_call("later", "a", "never", arguments='{"n": 1} {'),
        ),
        make_assistant_turn(3, make_tool_call("c", "a", arguments='{"n": "1"}')),
        *[
            make_tool_result(turn, call_id)
            for turn, call_id in enumerate(["x", "y", "a", "a", "?", None], 4)
        ],
        make_tool_result(1, "c", conv_id=2),
        make_assistant_turn(1, make_tool_call("c", "c", arguments=None), conv_id=None),
        make_tool_result(None, "c", None, conv_id=None),
        (None, None, None, None, None, None),
    ]
    expected = [
        ("message", None, []),
        ("tool_call", "a", ["unmet_dependency"]),
        ("tool_result", "a", []),
        ("tool_call", None, ["missing_id", "unknown_tool", "malformed_arguments"]),
        ("tool_call", "x", ["cyclic_dependency"]),
        ("tool_result", "x", []),
        ("tool_call", "y", ["cyclic_dependency"]),
        ("tool_result", "y", []),
        ("message", None, []),
        ("tool_call", "a", ["duplicate_id", "unknown_tool"]),
        (
            "tool_call",
            "later",
            ["malformed_arguments", "unmet_dependency", "no_result"],
        ),
        ("message", None, []),
        ("tool_call", "c", ["no_result", "$.n: type"]),
        ("tool_result", "a", ["duplicate_result"]),
        ("tool_result", "?", ["orphan_result"]),
        ("tool_result", None, ["orphan_result"]),
    ]
    other_conversation_events = [
        (2, 0, "tool_result", "c", ["orphan_result"]),
        (None, 0, "message", None, []),
        (None, 1, "message", None, []),
        (None, 2, "tool_call", "c", ["malformed_arguments", "cyclic_dependency"]),
        (None, 3, "tool_result", "c", []),
    ]
    events = link_tool_calls(log(rows), TOOLS).drop("json")
    assert_rows(
        events,
        [(1, n, *event) for n, event in enumerate(expected)]
        + other_conversation_events,
    )


def test_orders_large_conversation_with_random_dependencies(as_if_huge):
    rng, rows, dependencies = random.Random(0), [], {}
    for turn in range(0, 60, 2):
        calls = []
        for call_id in (f"{turn}-{n}" for n in range(8)):
            dependencies[call_id] = rng.sample(
                list(dependencies)[-10:], min(len(dependencies), 2)
            )
            calls.append(make_tool_call(call_id, *dependencies[call_id]))
            rows.append(make_tool_result(turn + 1, call_id))
        rows.append(make_assistant_turn(turn, *rng.sample(calls, 8)))
    events = link_tool_calls(log(rows), TOOLS).collect()
    assert sorted(event.position for event in events) == list(range(30 * 17))
    assert not any(event.problems for event in events)
    positions = {(event.kind, event.call_id): event.position for event in events}
    for call_id, dep_ids in dependencies.items():
        assert positions["tool_result", call_id] == positions["tool_call", call_id] + 1
        assert all(
            positions["tool_result", dep_id] < positions["tool_call", call_id]
            for dep_id in dep_ids
        )


@pytest.mark.parametrize(
    "texts", [[], ["", "tied", "x" * 1_000_000]], ids=["empty", "tied"]
)
def test_logs_without_tool_columns_are_plain_messages(texts):
    events = link_tool_calls(
        frame(TURN_SCHEMA, [(1, 0, "user", text) for text in texts]), {}
    ).collect()
    assert sorted(event.position for event in events) == list(range(len(texts)))
    assert sorted(json.loads(event.json)["content"] for event in events) == texts


def test_validates_each_json_schema_keyword():
    schema = {
        "type": "object",
        "required": ["id"],
        "additionalProperties": False,
        "properties": {
            "id": {"type": ["integer", "null"], "minimum": 1, "maximum": 9},
            "code": {
                "type": "string",
                "minLength": 2,
                "maxLength": 3,
                "pattern": "^[a-z]+$",
            },
            "mode": {"enum": ["on", 1, None]},
            "tags": {
                "maxItems": 2,
                "items": {"properties": {"ok": {"type": "boolean"}}},
            },
        },
    }
    cases = {
        '{"id": 2.0, "code": "ab", "mode": 1.0, "tags": [{"ok": true}, 5]}': [],
        '{"id": null, "mode": null}': [],
        "[1]": ["$: type"],
        "null": ["$: type"],
        '{"other": 1}': ["$.id: required", "$: additionalProperties"],
        '{"id": 0.5, "code": 77}': ["$.id: type", "$.id: minimum", "$.code: type"],
        '{"id": "5", "code": null}': ["$.id: type", "$.code: type"],
        '{"id": 10, "code": "A"}': [
            "$.id: maximum",
            "$.code: pattern",
            "$.code: minLength",
        ],
        '{"id": 1, "mode": "1", "code": "abcd"}': ["$.code: maxLength", "$.mode: enum"],
        '{"id": 1, "tags": [{"ok": 1}, {"ok": 0}, {}]}': [
            "$.tags: maxItems",
            "$.tags[].ok: type",
        ],
    }
    df = frame("text string", [(text,) for text in cases])
    assert_rows(
        df.select("text", find_violations(F.parse_json("text"), schema)), cases.items()
    )
    with pytest.raises(ValueError, match="oneOf"):
        find_violations(F.parse_json("text"), {"items": {"oneOf": []}})


def test_canonicalizes_equivalent_json_and_returns_null_for_malformed():
    equivalent = ['{"b":[100,"/"],"a":0.5}', ' {"a": 5e-1, "b": [1.0e2, "\\/"]} ']
    malformed = ['{"a":1}}', '{"a":1},2', "[1]]", "{'a':1}", '{"a":1,"a":2}', "", None]
    df = frame("text string", [(text,) for text in equivalent + malformed])
    expected = [('{"a":0.5,"b":[100,"/"]}',)] * 2 + [(None,)] * len(malformed)
    assert_rows(df.select(canonical_json(parse_json("text"))), expected)
