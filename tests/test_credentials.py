"""Tests for credential masking in stored logs. All credentials here are synthetic."""

import json

import pytest

from meterflow.functions.credentials import mask_text
from meterflow.plans import errors
from meterflow.sources.store import Store
from meterflow.sources.stored import ERROR_LOG
from tests.support.compare import records

CASES = {
    "refused, password=madeup Authorization: Bearer madeup": "refused, password=*** Authorization: ***",
    "sent Bearer madeup twice": "sent Bearer *** twice",
    'password="madeup madeup madeup" next': 'password="***" next',
    "{'password': 'madeup', 'n': 1} secret_key=madeup&x=1": "{'password': '***', 'n': 1} secret_key=***&x=1",
    r'stray " body={\"api_key\":\"madeup madeup\"}': r'stray " body={\"api_key\":\"***\"}',
    "tokens: ['madeup', 'made]up'] max_tokens=5 token_count: 2": "tokens: *** max_tokens=5 token_count: 2",
    '{"token":["madeup"],"password":{"new":"made}up"},"n":1}': '{"token":"***","password":"***","n":1}',
    r'{"token": "made\"up", "max_tokens": 5, "secret": 12}': '{"token": "***", "max_tokens": 5, "secret": "***"}',
    r'{"body":"{\"password\":\"madeup\",\"a\":\"b\"}"}': r'{"body":"{\"password\":\"***\",\"a\":\"b\"}"}',
    r'{"\u0070wd":"madeup"}': r'{"\u0070wd":"***"}',
    r'{"note":"pwd=\"madeup\"","a":"token=","b":2}': r'{"note":"pwd=\"***\"","a":"token=","b":2}',
    '{"a": 1, "secret": {"cut": "madeup': '{"a": 1, "secret": "***"',
    r'{"body":"{\"password\":\"madeup': r'{"body":"{\"password\":\"***\"',
    "the token has expired": "the token has expired",
}


@pytest.mark.parametrize(("text", "masked"), CASES.items())
def test_credentials_are_fully_masked_at_any_nesting_depth(text, masked):
    assert mask_text(text) == masked


def test_stored_tables_contain_no_credentials(spark, folder, store_dir):
    base_log = {"time": "2025-01-06T00:00:00Z", "level": "error"}
    lines = [
        json.dumps(
            {**base_log, "message": text, "fields": {"body": text, "cookie": [text]}}
        )
        for text in CASES
    ]
    input_dir = folder(
        import_lines=[{"line": line} for line in [*lines, *CASES]],
        exchanges=[
            {"status_code": 500, "response_body": body} for body in [*lines, *CASES]
        ],
    )
    errors.server_log_ingest(spark, input_dir, store_dir=store_dir)
    errors.error_log_ingest(spark, input_dir, store_dir=store_dir)
    for table, rows_per_case in (
        (errors.SERVER_LOG, 1),
        (errors.UNREADABLE_LINES, 1),
        (ERROR_LOG, 2),
    ):
        stored = records(Store(spark, store_dir).read(table))
        assert len(stored) == rows_per_case * len(CASES) and "made" not in str(stored)
