"""Test tool call linking, ordering, validation and serialization. All chat turns here are synthetic."""

import json

import pytest
from pyspark.sql.functions import lit

from meterflow.llm.argument_schemas import find_schema_violations
from meterflow.llm.tool_calls import chat_records
from tests.llm.corpora import COLLIDING_COLUMNS, EDGE_CASE_TEXTS
from tests.support.compare import records, sorted_tuples

SCHEMA = (
    "conv_id long, turn long, role string, text string,"
    " tool_calls array<struct<id string, name string, arguments string, depends_on array<string>>>, tool_call_id string"
)
WEATHER_SCHEMA = {
    "type": "object",
    "properties": {
        "city": {"type": "string"},
        "days": {"type": ["integer", "null"], "minimum": 1, "maximum": 7},
        "units": {"type": "array", "items": {"enum": ["c", "f"]}},
        "near": {
            "type": "object",
            "properties": {"exact": {"type": "boolean"}},
            "required": ["exact"],
        },
    },
    "required": ["city"],
    "additionalProperties": False,
}
TOOLS = {"weather": WEATHER_SCHEMA, "any": {}}


@pytest.fixture
def messages(spark):
    return lambda *rows: spark.createDataFrame(rows, SCHEMA).withColumns(
        {name: lit(name) for name in COLLIDING_COLUMNS}
    )


def _assistant_turn(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, list(calls), None


def _tool_call(call_id, *depends_on, name="any", arguments="{}"):
    return call_id, name, arguments, list(depends_on)


def _tool_result_turn(conv_id, turn, call_id, text="done"):
    return conv_id, turn, "tool", text, None, call_id


def test_calls_are_topologically_sorted_and_followed_by_results(messages):
    calls = (
        _tool_call("c", "b", "a"),
        _tool_call("b", "a"),
        _tool_call("a", arguments='{ "z": [1, {"y": 2, "x": "é"}], "m": null }'),
    )
    rows = [
        (1, 0, "user", 'Say "hi"', None, None),
        _assistant_turn(1, 1, *calls),
        (1, 3, "user", "Well?", None, None),
    ]
    rows += [
        _tool_result_turn(1, 2, "c", "C"),
        _tool_result_turn(1, 4, "a", "A"),
        _tool_result_turn(1, 2000, "b", "B"),
    ]
    (actual,) = records(chat_records(messages(*rows, *rows), TOOLS))
    expected_calls = [
        {
            "id": "a",
            "name": "any",
            "arguments": {"z": [1, {"y": 2, "x": "é"}], "m": None},
        },
        {"id": "b", "name": "any", "arguments": {}, "depends_on": ["a"]},
        {"id": "c", "name": "any", "arguments": {}, "depends_on": ["a", "b"]},
    ]
    expected = [
        {"role": "user", "content": 'Say "hi"'},
        {"role": "assistant", "tool_calls": expected_calls},
        *(
            {
                "role": "tool",
                "name": "any",
                "tool_call_id": call_id,
                "content": call_id.upper(),
            }
            for call_id in "abc"
        ),
        {"role": "user", "content": "Well?"},
    ]
    assert actual["json"] == json.dumps(
        {"messages": expected}, sort_keys=True, separators=",:", ensure_ascii=False
    )
    assert (actual["n_messages"], actual["n_calls"], actual["is_valid"]) == (6, 3, True)


def test_reports_all_validation_errors_without_dropping_messages(messages):
    cases = {
        "unanswered": [_assistant_turn(0, 0, _tool_call("a"))],
        "orphan_result": [_tool_result_turn(1, 0, "a"), _tool_result_turn(1, 1, None)],
        "repeated_result": [
            _assistant_turn(2, 0, _tool_call("a")),
            _tool_result_turn(2, 1, "a"),
            _tool_result_turn(2, 2, "a"),
        ],
        "early_result": [
            _tool_result_turn(3, 0, "a"),
            _assistant_turn(3, 1, _tool_call("a")),
        ],
        "repeated_id": [
            _assistant_turn(4, 0, _tool_call("a")),
            _tool_result_turn(4, 1, "a"),
            _assistant_turn(4, 2, _tool_call("a")),
        ],
        "missing_id": [_assistant_turn(5, 0, _tool_call(None), None)],
        "cycle": [
            _assistant_turn(6, 0, _tool_call("a", "b"), _tool_call("b", "a")),
            _tool_result_turn(6, 1, "a"),
            _tool_result_turn(6, 2, "b"),
        ],
        "unmet_dependency": [
            *(
                _assistant_turn(7, 0, _tool_call("a", "b")),
                _tool_result_turn(7, 1, "a"),
            ),
            *(
                _assistant_turn(7, 2, _tool_call("b", "a", None)),
                _tool_result_turn(7, 3, "b"),
            ),
        ],
        "unknown_tool": [
            _assistant_turn(8, 0, _tool_call("a", name=None)),
            _tool_result_turn(8, 1, "a"),
        ],
        "unreadable_arguments": [
            _assistant_turn(9, 0, _tool_call("a", arguments='{"cut')),
            _tool_result_turn(9, 1, "a"),
        ],
        "missing $.city": [
            _assistant_turn(10, 0, _tool_call("a", name="weather")),
            _tool_result_turn(10, 1, "a"),
        ],
    }
    actual = records(
        chat_records(
            messages(*(row for rows in cases.values() for row in rows)), TOOLS
        ).orderBy("conv_id")
    )
    for row, (expected_error, rows) in zip(actual, cases.items(), strict=True):
        assert {error["problem"] for error in row["problems"]} == {
            expected_error
        } and not row["is_valid"]
        assert len(json.loads(row["json"])["messages"]) == len(rows)
    assert actual[7]["problems"] == [
        {"turn": 0, "call_id": "a", "problem": "unmet_dependency"}
    ]


def test_validates_arguments_against_schema_recursively(spark):
    cases = {
        '{"city": "Bonn", "days": 7, "units": ["c"], "near": {"exact": true}}': [],
        '{"city": "Bonn", "days": null}': [],
        '{"city": "Bonn", "days": 1.0}': [],
        '{"city": null, "days": 1.5}': ["wrong_type $.city", "wrong_type $.days"],
        '{"city": 1, "days": "9"}': ["wrong_type $.city", "wrong_type $.days"],
        '{"days": 8, "x": 1}': [
            "missing $.city",
            "out_of_range $.days",
            "unexpected $.x",
        ],
        '{"city": "", "units": ["c", "k"], "near": {}}': [
            "not_allowed $.units[]",
            "missing $.near.exact",
        ],
        "[]": ["wrong_type $"],
    }
    arguments_df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert (
        dict(
            sorted_tuples(
                arguments_df.selectExpr(
                    "text", find_schema_violations("parse_json(text)", WEATHER_SCHEMA)
                )
            )
        )
        == cases
    )
    with pytest.raises(ValueError, match="oneOf"):
        find_schema_violations("value", {"oneOf": []})


def test_long_and_skewed_conversations_are_split_into_bounded_records(messages):
    long_conversation = [(1, turn, "user", str(turn), None, None) for turn in range(25)]
    null_key_rows = [
        (None, None, "user", str(index), None, None) for index in range(400)
    ]
    actual = records(
        chat_records(
            messages(*long_conversation, *null_key_rows), TOOLS, turns_per_record=10
        ).orderBy("part")
    )
    texts = [
        [message["content"] for message in json.loads(row["json"])["messages"]]
        for row in actual
        if row["conv_id"]
    ]
    assert texts == [
        [str(turn) for turn in range(start, min(start + 10, 25))]
        for start in (0, 10, 20)
    ]
    message_counts = [row["n_messages"] for row in actual if row["conv_id"] is None]
    assert sum(message_counts) == 400 and max(message_counts) < 80


def test_conversations_without_tool_calls_preserve_edge_case_texts(rows):
    texts = [*EDGE_CASE_TEXTS, "long " * 200_000]
    turns = [
        (1, None, None, "unplaced"),
        *((1, turn, "user", text) for turn, text in enumerate(texts)),
    ]
    null_turn_record, main_record = records(
        chat_records(rows("conversations", turns), TOOLS).orderBy("part")
    )
    assert [
        message.get("content")
        for message in json.loads(main_record["json"])["messages"]
    ] == texts
    assert (null_turn_record["part"], null_turn_record["json"]) == (
        None,
        '{"messages":[{"content":"unplaced"}]}',
    )


def test_empty_input_returns_no_rows(rows):
    assert sorted_tuples(chat_records(rows("conversations", []), {})) == []
