"""Tests that valid JSON is processed at any size or nesting depth. All requests and responses are synthetic."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterflow.functions.outsized_json import as_variant, limit_json_depth
from meterflow.jobs import discover_jobs
from meterflow.operators.payloads.sanitizing import sanitize
from tests.support.compare import sorted_tuples
from tests.support.tables import at, write_data_dir

OVERSIZED_VALUES = [
    f'"{"x" * 21_000_000}"',
    "[" * 1100 + "]" * 1100,
    '{"a":' * 12_000 + "1" + "}" * 12_000,
    "9" * 1200,
    f'[{"9" * 5000}, "\\ud800"]',
    '{"twice": 1, "twice": 2}',
]
IDS = range(1, len(OVERSIZED_VALUES) + 1)


def _make_oversized_json(fields, padding):
    return f'{{"ballast": {padding}, {json.dumps(fields)[1:]}'


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    turns = [
        {"role": "user", "content": "hello"},
        {"type": "function_call_output", "call_id": "c"},
    ]
    image = {"type": "image_generation_call", "result": "pixels"}
    usage = {"input_tokens": 3, "output_tokens": 4}
    events = [
        {"type": "response.output_text.delta", "delta": "hi"},
        {"type": "response.completed", "response": {"usage": usage, "output": [image]}},
    ]
    exchanges = [
        {
            "protocol": "responses",
            "api_key_id": 1,
            "request_body": _make_oversized_json({"input": turns}, padding),
            "response_body": "".join(
                f"data: {_make_oversized_json(event, padding)}\n" for event in events
            ),
        }
        for padding in [*OVERSIZED_VALUES, "[" * 1100 + "]" * 1099, "9" * 1200 + "x"]
    ]
    return write_data_dir(tmp_path_factory.mktemp("outsized"), exchanges=exchanges)


EXPECTED = {
    "prompt_extraction": (["prompt"], ["hello"], None),
    "prompt_redaction": (["redacted"], ["hello"], None),
    "moderation_screening": ([], [], None),
    "session_keys": (["first_id", "requests"], [1, len(OVERSIZED_VALUES)], None),
    "tool_call_audit": (["outputs"], [1], None),
    "payload_sanitizing": ([], [], None),
    "response_usage": (["input_tokens", "output_tokens"], [3, 4], [0, 0]),
    "response_images": (["images"], [1], None),
    "response_assembly": (["text"], ["hi"], [""]),
}


@pytest.mark.parametrize("name", EXPECTED)
def test_only_malformed_bodies_are_skipped(spark, archive, name):
    columns, valid, malformed = EXPECTED[name]
    expected = [(row_id, *valid) for row_id in IDS] + [
        (len(IDS) + i, *malformed) for i in (1, 2) if malformed
    ]
    assert (
        sorted_tuples(discover_jobs()[name](spark, archive).select("id", *columns))
        == expected
    )
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_history_comparison_is_consistent_across_parsers(spark, folder):
    first = '{"b": [1.50, 1e2, "é"], "a": null}'
    nested = "[" * 1100 + "{}" + "]" * 1100
    histories = [
        [first],
        [first, nested.format(1)],
        [first, nested.format(2)],
        [first, nested.format(" 1"), *["0"] * 300],
    ]
    histories.append([*histories[-1], "0"])
    bodies = [f'{{"messages": [{", ".join(history)}]}}' for history in histories]
    rows = [
        {"api_key_id": 1, "request_body": body, "created_at": at(seconds=n)}
        for n, body in enumerate(bodies)
    ]
    threads_df = discover_jobs()["conversation_threads"](spark, folder(exchanges=rows))
    assert sorted_tuples(threads_df, "id", "parent_id") == [
        (1, None),
        (2, 1),
        (3, 1),
        (4, 2),
        (5, 4),
    ]


def test_deeply_nested_secret_is_masked():
    body = '{"a":[' * 6000 + '{"password":"madeup","n":1.10}' + "]}" * 6000
    assert sanitize(body, 1 << 20) == (1, False, body.replace("madeup", "[REDACTED]"))
    assert sanitize(f'{{"token":{body}}}', 1 << 20) == (
        1,
        False,
        '{"token":"[REDACTED]"}',
    )
    assert sanitize(body[:-1], 1 << 20) == (None, None, None)


@settings(deadline=None, max_examples=1000)
@given(
    st.lists(
        st.sampled_from(
            ["[", "[", "]", "]", "{", "}", '"a"', '"]"', ":", ",", "1", "NaN"]
        ),
        max_size=9,
    )
)
def test_depth_limiting_preserves_json_validity(tokens):
    def can_parse(parse):
        try:
            parse()
        except ValueError:
            return False
        return True

    text = "".join(tokens)
    is_json = can_parse(lambda: json.loads(text))
    assert (
        can_parse(
            lambda: json.loads(
                limit_json_depth(text, 2, lambda part: str(json.loads(part)))
            )
        )
        == is_json
    )
    assert (as_variant(text) is not None) == (is_json and "NaN" not in text)
