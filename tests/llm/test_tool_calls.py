"""Tests for linking, ordering, validating and serializing tool calls. All chats are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import parse_json

from settlebook.llm.json_schema import schema_violations
from settlebook.llm.tool_calls import CALL, RESULT, format_chats
from tests.llm.corpus import table, with_conflicting_columns

SCHEMA = "conv_id string, turn long, role string, text string"
TOOLS = {"look": {"type": "object", "properties": {"at": {"type": "string"}}}}


def make_tool_call(call_id, *depends_on, name="look", arguments=None):
    return CALL, json.dumps(
        {
            "name": name,
            "id": call_id,
            "arguments": arguments or {},
            "depends_on": depends_on,
        }
    )


def result(call_id, content="ok"):
    return RESULT, json.dumps({"id": call_id, "content": content})


def make_shuffled_call_graph():
    rng = random.Random(0)
    calls = [
        make_tool_call(f"c{n}", *(f"c{m}" for m in range(n) if rng.random() < 0.12))
        for n in range(25)
    ]
    messages = calls + [result(f"c{n}") for n in range(25)]
    rng.shuffle(messages)
    return messages


CHATS = {
    "canonical": [
        ("user", 'say "é"\n'),
        make_tool_call(7, arguments='{"z": {"b": 1.50, "a": [null]}, "at": "x"}'),
        ("assistant", None),
        (RESULT, '{"content": {"y": true,  "x": "\\u00e9"}, "id": "7"}'),
    ],
    "graph": make_shuffled_call_graph(),
    "chain": [
        message
        for n in range(300)
        for message in (make_tool_call(f"c{n}", *[f"c{n - 1}"][:n]), result(f"c{n}"))
    ],
    "malformed": [(CALL, "{oops"), (RESULT, "[1]"), (CALL, None)],
    "duplicate_id": [
        make_tool_call("a"),
        make_tool_call("a"),
        result("a"),
        result("a", "again"),
    ],
    "missing_result": [make_tool_call("a")],
    "orphan_result": [result("a")],
    "unknown_tool": [make_tool_call("a", name="jump"), result("a")],
    "unknown_dependency": [make_tool_call("a", "nothing"), result("a")],
    "dependency_cycle": [
        make_tool_call("a", "c"),
        make_tool_call("b", "a"),
        make_tool_call("c", "b"),
        make_tool_call("d", "d"),
        *map(result, "abcd"),
    ],
    "type:$.at": [make_tool_call("a", arguments={"at": 1}), result("a")],
    "missing_role": [(None, "x" * 1_000_000)],
}


@pytest.fixture(scope="module")
def formatted(spark):
    rows = [
        (name, turn, *message)
        for name, chat in CHATS.items()
        for turn, message in enumerate(chat)
    ]
    messages_df = with_conflicting_columns(
        table(spark, SCHEMA, rows * 2), "json", "faults", "call_id", "part"
    )
    return {row.conv_id: row for row in format_chats(messages_df, TOOLS).collect()}


def test_json_is_canonical_and_result_follows_call(formatted):
    arguments = {"at": "x", "z": {"a": [None], "b": 1.5}}
    messages = [
        {"role": "user", "content": 'say "é"\n'},
        {
            "role": CALL,
            "id": "7",
            "name": "look",
            "arguments": arguments,
            "depends_on": [],
        },
        {"role": RESULT, "id": "7", "content": {"x": "é", "y": True}},
        {"role": "assistant", "content": ""},
    ]
    expected = json.dumps(
        {"messages": messages},
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
    )
    assert formatted["canonical"][2:] == (expected, 4, 1, 1, [], True)


@pytest.mark.parametrize("name", ["graph", "chain"])
def test_calls_are_topologically_sorted(formatted, name):
    messages = json.loads(formatted[name].json)["messages"]
    completed_ids = set()
    for call, response in zip(messages[::2], messages[1::2]):
        assert (call["role"], response["role"], response["id"]) == (
            CALL,
            RESULT,
            call["id"],
        )
        assert completed_ids.issuperset(call["depends_on"])
        completed_ids.add(call["id"])
    assert formatted[name].valid and len(messages) == len(CHATS[name])


@pytest.mark.parametrize("fault", list(CHATS)[3:])
def test_reports_validation_errors_without_dropping_messages(formatted, fault):
    chat = formatted[fault]
    assert (chat.faults, chat.valid) == ([fault], False)
    assert (
        len(json.loads(chat.json)["messages"]) == chat.n_messages == len(CHATS[fault])
    )


def test_splits_long_conversations_and_isolates_messages_with_null_keys(spark):
    rows = [("a", turn, "user", "hi") for turn in range(25)]
    rows += [
        (None, 0, "user", "x"),
        (None, 0, *make_tool_call("a")),
        ("a", None, "user", "y"),
    ]
    chats_df = format_chats(table(spark, SCHEMA, rows), {}, turns_per_part=10).orderBy(
        "conv_id", "part"
    )
    assert [
        (row.conv_id, row.part, row.n_messages, row.faults)
        for row in chats_df.collect()
    ] == [
        *[(None, 0, 1, ["unplaced"])] * 2,
        ("a", None, 1, ["unplaced"]),
        *[("a", 0, 10, []), ("a", 1, 10, []), ("a", 2, 5, [])],
    ]


def test_empty_input_returns_no_chats(spark):
    assert format_chats(table(spark, SCHEMA, []), TOOLS).collect() == []


def test_validates_json_schema_keywords(spark):
    schema = {
        "type": "object",
        "required": ["n"],
        "additionalProperties": False,
        "properties": {
            "n": {"type": ["integer", "null"], "minimum": 1, "maximum": 9},
            "unit": {"enum": ["c", 1]},
            "a.b": {"type": "string", "minLength": 2, "maxLength": 3, "pattern": "^x"},
            "stops": {
                "minItems": 1,
                "maxItems": 2,
                "items": {"type": "object", "required": ["to"]},
            },
        },
    }
    cases = {
        '{"n": 2.0, "unit": 1, "a.b": "xy", "stops": [{"to": null}]}': [],
        '{"n": null}': [],
        "[]": ["type:$"],
        '{"other": 1}': ["required:$.n", "additionalProperties:$.other"],
        '{"n": "3", "unit": "1"}': ["type:$.n", "enum:$.unit"],
        '{"n": 0.5, "a.b": null}': ["type:$.n", "minimum:$.n", "type:$.a.b"],
        '{"n": 10, "a.b": "y", "stops": []}': [
            "maximum:$.n",
            "minLength:$.a.b",
            "pattern:$.a.b",
            "minItems:$.stops",
        ],
        '{"n": 1, "stops": [{}, 1, {}]}': [
            "maxItems:$.stops",
            "required:$.stops[].to",
            "type:$.stops[]",
        ],
    }
    json_df = table(spark, "text string", [(text,) for text in cases])
    assert (
        dict(
            json_df.select(
                "text", schema_violations(parse_json("text"), schema)
            ).collect()
        )
        == cases
    )
    with pytest.raises(ValueError, match="oneOf"):
        schema_violations(parse_json("text"), {"oneOf": []})
