"""Tests that jobs over archived exchanges match pure Python reference implementations on every row."""

import json
import re
from collections import defaultdict
from datetime import timedelta

import pytest

from meterflow.functions.secrets import PROMPT_MARKER, PROMPT_PATTERNS
from meterflow.operators.payloads.sanitizing import MASK, is_sensitive, sanitize
from meterflow.plans import payloads
from tests.support import archive
from tests.support.archive import MISSING, canonical_json, get, loads
from tests.support.compare import assert_rows, input_rows, records, sorted_tuples
from tests.support.tables import at, write_data_dir


def _stream(*events):
    return "".join(
        f"data: {event if isinstance(event, str) else json.dumps(event)}\r\n\r\n"
        for event in events
    )


def _make_request_body(*turns, **fields):
    return json.dumps(
        {**fields, "messages": [{"role": "user", "content": turn} for turn in turns]}
    )


def _function_call_event(index, name):
    return {
        "type": "response.output_item.added",
        "output_index": index,
        "item": {"type": "function_call", "name": name},
    }


def _arguments_delta_event(index, delta):
    return {
        "type": "response.function_call_arguments.delta",
        "output_index": index,
        "delta": delta,
    }


# All chat turns, secrets and malformed bodies below are synthetic.
EDGE_CASE_EXCHANGES = [
    {"request_body": _make_request_body("hello") + " trailing"},
    {"request_body": _make_request_body("hello") + "]"},
    {
        "request_body": '{"messages": [], "messages": [{"role": "USER", "content": "the last key counts"}]}'
    },
    {"request_body": '{"messages": [null, 7, "text", {"role": "user", "content": 5}]}'},
    {
        "request_body": _make_request_body(
            "earlier",
            "\u3000\u0085 ",
            [{"text": "<system-reminder>x"}, {"type": "tool_result", "text": "y"}],
        )
    },
    {"request_body": _make_request_body("\U0001f642" * 12_001)},
    {
        "request_body": _make_request_body(
            "密钥"
            + "ab12" * 16
            + " token=madeup123 Bearer madeupmadeup1 https://host.example/a?b 完"
        )
    },
    {
        "request_body": _make_request_body(
            [
                {"image_url": "u"},
                {"image_url": {"url": "u"}},
                {"source": {"media_type": "a/b", "data": "QQ"}},
            ]
        )
    },
    {"request_body": '{"input": "plain"}', "protocol": "responses"},
    {
        "request_body": '{"input": [{"role": "user", "content": "plain"}]}',
        "protocol": "responses",
    },
    {
        "request_body": '{"input": [{"type": "function_call_output", "call_id": 5}]}',
        "protocol": "responses",
    },
    {"request_body": "null"},
    {
        "request_body": '[{"Password ": {"token": 1}, "max_tokens": 1.50, "n": 123456789012345678901234567890}]'
    },
    {
        "response_body": _stream(
            _arguments_delta_event(0, "lost"),
            _function_call_event(0, "a"),
            _arguments_delta_event(0, "1"),
            _function_call_event(0, "b"),
            _arguments_delta_event(0, "2"),
        ),
        "protocol": "chat",
    },
    {
        "response_body": _stream(
            {
                "type": "response.done",
                "response": {"usage": {"input_tokens": "3", "output_tokens": 4}},
            }
        ),
        "protocol": "chat",
    },
    {
        "response_body": ' data: {"type": "message_delta", "usage": {"output_tokens": 9}}\n'
        + _stream("[1]", '{"cut": ')
    },
    {
        "response_body": '{\n "data": [{"url": "a"}, {"url": "a"}]\n}',
        "protocol": "images",
    },
]


@pytest.fixture(scope="module")
def archive_dir(data_dir, tmp_path_factory):
    rows = input_rows(data_dir, "exchanges")
    edge_cases = [
        {**row, "id": -i, "api_key_id": 1}
        for i, row in enumerate(EDGE_CASE_EXCHANGES, 1)
    ]
    return write_data_dir(
        tmp_path_factory.mktemp("archive"), exchanges=rows + edge_cases
    )


@pytest.fixture(scope="module")
def exchanges(archive_dir):
    return input_rows(archive_dir, "exchanges")


def _filter_successful(exchanges, *protocols):
    return [
        row
        for row in exchanges
        if row["status_code"] < 400 and row["protocol"] in protocols
    ]


def test_prompt_extraction(spark, archive_dir, exchanges):
    expected = [
        (row["id"], *archive.prompt(row)) for row in exchanges if archive.prompt(row)
    ]
    assert_rows(payloads.prompt_extraction(spark, archive_dir), expected)


def test_prompt_redaction(spark, archive_dir, exchanges):
    expected = []
    for row in filter(archive.prompt, exchanges):
        text = prompt = archive.prompt(row)[0]
        for pattern in PROMPT_PATTERNS:
            text = re.sub(
                pattern,
                lambda match: "".join(match.groups()) + PROMPT_MARKER,
                text,
                flags=re.ASCII,
            )
        expected.append((row["id"], text, text[:240], text != prompt))
    assert_rows(payloads.prompt_redaction(spark, archive_dir), expected)


def test_secret_directly_after_chinese_character_is_redacted(spark, folder):
    redacted_df = payloads.prompt_redaction(
        spark, folder(exchanges=[EDGE_CASE_EXCHANGES[6]]), marker="$x"
    )
    assert sorted_tuples(redacted_df, "redacted") == [
        ("密钥$x token=$x Bearer $x $x 完",)
    ]


def test_response_usage(spark, archive_dir, exchanges):
    responses = _filter_successful(
        exchanges, "messages", "chat", "responses", "contents"
    )
    assert_rows(
        payloads.response_usage(spark, archive_dir),
        [(row["id"], *archive.token_counts(row)) for row in responses],
    )


def test_unicode_escaped_names_are_recognized(spark, folder):
    # Synthetic response and request, with one character escaped in each name the jobs match on.
    response = _stream(
        r'{"type": "response.done", "response": {"\u0075sage": {"input_tokens": 3, "output_tokens": 4}}}',
        r'{"type": "response.output_text.d\u0065lta", "d\u0065lta": "hi"}',
        r'{"d\u0061ta": [1, 2]}',
    )
    request = r'{"input": [{"type": "function\u005fcall_output"}]}'
    tables = folder(
        exchanges=[
            {
                "protocol": "responses",
                "request_body": request,
                "response_body": response,
            }
        ]
    )
    assert sorted_tuples(payloads.response_usage(spark, tables)) == [(1, 3, 4, 0, 0)]
    assert sorted_tuples(payloads.response_assembly(spark, tables), "text") == [("hi",)]
    assert sorted_tuples(payloads.response_images(spark, tables)) == [(1, 2)]
    assert sorted_tuples(payloads.tool_call_audit(spark, tables), "outputs") == [(1,)]


def test_response_images(spark, archive_dir, exchanges):
    counts = [
        (row["id"], archive.image_count(row["response_body"]))
        for row in exchanges
        if row["status_code"] < 400
    ]
    assert_rows(
        payloads.response_images(spark, archive_dir), [row for row in counts if row[1]]
    )


def test_response_assembly(spark, archive_dir, exchanges):
    expected = [
        (row["id"], *archive.parse_reply(row["response_body"]))
        for row in _filter_successful(exchanges, "chat", "responses")
    ]
    assert_rows(payloads.response_assembly(spark, archive_dir), expected)


def test_session_keys(spark, archive_dir, exchanges):
    sessions = defaultdict(list)
    for row in exchanges:
        if row["protocol"] in ("messages", "chat", "responses") and isinstance(
            body := loads(row["request_body"]), dict
        ):
            source, session_id, initial_content = archive.session(body)
            sessions[row["api_key_id"], session_id, initial_content].append(
                (row["id"], source, session_id)
            )
    expected = [
        (*request, min(group)[0], len(group))
        for group in sessions.values()
        for request in group
    ]
    assert_rows(payloads.session_keys(spark, archive_dir), expected)


def test_tool_call_audit(spark, archive_dir, exchanges):
    def extract_ids(row, name, *types):
        items = get(loads(row["request_body"]), "input", list, [])
        return [
            get(item, name, str, "").strip(" ")
            for item in items
            if get(item, "type") in types
        ]

    expected = []
    for row in exchanges:
        if row["protocol"] == "responses" and (
            output_ids := extract_ids(row, "call_id", "function_call_output")
        ):
            unreferenced = sorted(
                set(output_ids) - {""} - set(extract_ids(row, "id", "item_reference"))
            )
            has_call = any(extract_ids(row, "call_id", "function_call", "tool_call"))
            expected.append(
                (
                    row["id"],
                    len(output_ids),
                    "" in output_ids,
                    has_call,
                    any(output_ids) and not unreferenced,
                    unreferenced,
                )
            )
    assert_rows(payloads.tool_call_audit(spark, archive_dir), expected)


def test_conversation_threads(spark, archive_dir, exchanges):
    prior_requests, expected = defaultdict(list), {}
    for row in sorted(exchanges, key=lambda row: (row["created_at"], row["id"])):
        body = loads(row["request_body"])
        history = get(
            body,
            {"messages": "messages", "chat": "messages", "contents": "contents"}.get(
                row["protocol"], "-"
            ),
            list,
        )
        if row["api_key_id"] is None or not history:
            continue
        candidates = prior_requests[
            row["api_key_id"],
            row["protocol"],
            canonical_json([body.get("model"), body.get("system")]),
        ]
        matches = [
            (len(prefix), time, row_id)
            for prefix, time, row_id in candidates
            if history[: len(prefix)] == prefix
        ]
        _, _, parent_id = max(
            (
                match
                for match in matches
                if row["created_at"] - match[1] <= timedelta(minutes=5)
            ),
            default=[None] * 3,
        )
        thread_id, depth = (
            (row["id"], -1) if parent_id is None else expected[parent_id][2:]
        )
        expected[row["id"]] = (row["id"], parent_id, thread_id, depth + 1)
        candidates.append((history, row["created_at"], row["id"]))
    assert_rows(payloads.conversation_threads(spark, archive_dir), expected.values())


def test_threads_resolve_to_arbitrary_depth(spark, folder):
    repeated = [
        {
            "request_body": _make_request_body("again"),
            "api_key_id": 1,
            "created_at": at(minutes=5 * n),
        }
        for n in range(70)
    ]
    late = {**repeated[0], "created_at": at(minutes=350, microseconds=1)}
    threads_df = payloads.conversation_threads(
        spark, folder(exchanges=[*repeated, late])
    )
    assert sorted_tuples(threads_df) == [
        (n + 1, n or None, 1, n) for n in range(70)
    ] + [(71, None, 71, 0)]


def _mask_value(value):
    if isinstance(value, dict):
        return {
            key: MASK if is_sensitive(key) else _mask_value(child)
            for key, child in value.items()
        }
    return [_mask_value(item) for item in value] if isinstance(value, list) else value


def _json_size_bytes(value):
    return len(json.dumps(value, ensure_ascii=False, separators=(",", ":")).encode())


def test_payload_sanitizing(spark, archive_dir, exchanges):
    max_bytes = 700
    actual = {
        row["id"]: row
        for row in records(
            payloads.payload_sanitizing(spark, archive_dir, max_bytes=max_bytes)
        )
    }
    well_formed = [
        row for row in exchanges if loads(row["request_body"]) is not MISSING
    ]
    assert actual.keys() == {row["id"] for row in well_formed}
    for row in well_formed:
        result, masked = actual[row["id"]], _mask_value(loads(row["request_body"]))
        assert result["original_bytes"] == len(row["request_body"].encode())
        assert result["redacted_keys"] == json.dumps(masked).count(MASK)
        assert result["truncated"] == (_json_size_bytes(masked) > max_bytes)
        histories = {
            name: get(masked, name, list, []) for name in ("messages", "contents")
        }
        truncated = [
            {**masked, name: items[start:]}
            for name, items in histories.items()
            for start in range(len(items))
        ]
        stub = {name: masked[name] for name in ["model"] if get(masked, name)}
        expected_body = next(
            body
            for body in [masked, *truncated, stub]
            if _json_size_bytes(body) <= max_bytes
        )
        assert json.loads(result["body"]) == expected_body


@pytest.mark.parametrize(
    ("key", "sensitive"),
    [
        (" Authorization ", True),
        ("sort_key", True),
        ("id_token", True),
        ("max_tokens", False),
        ("token_count", False),
        ("key", False),
    ],
)
def test_sensitive_keys(key, sensitive):
    assert is_sensitive(key) == sensitive


def test_sanitize_preserves_numeric_precision_and_handles_deep_nesting():
    assert (
        sanitize('{"n": 0.12345678901234567890123, "e": 1e400}', 99)[2]
        == '{"n":0.12345678901234567890123,"e":1e400}'
    )
    assert sanitize("[" * 2000 + '{"jwt": 1}' + "]" * 2000, 9999)[0] == 1
    assert sanitize(r'"\ud800"', 99)[2] == r'"\ud800"'
    assert sanitize("NaN", 99) == (None, None, None)
