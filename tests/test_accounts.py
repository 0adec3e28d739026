"""Tests for account timeout penalties and routing under load."""

import random
from datetime import timedelta

import pytest

from meterflow.plans import accounts
from tests.support.compare import assert_rows, input_rows
from tests.support.tables import START, at

WINDOW = timedelta(minutes=10)
PAUSE = timedelta(minutes=5)


def _reference_counts(data_dir, limit):
    counters, last_pause, expected = {}, {}, []
    for row in sorted(
        input_rows(data_dir, "error_logs"),
        key=lambda row: (row["created_at"], row["id"]),
    ):
        account_id = row["account_id"]
        event_time = row["created_at"]
        message = (row["error_message"] or "").lower()
        if account_id is None or not ("timeout" in message or "timed out" in message):
            continue
        window_end, count = counters.pop(account_id, (event_time, 0))
        window_end, count = (
            (window_end, count + 1)
            if event_time < window_end
            else (event_time + WINDOW, 1)
        )
        if count >= limit:
            last_pause[account_id] = event_time
        elif last_pause.get(account_id) != event_time:
            counters[account_id] = (window_end, count)
        expected.append(
            (
                row["id"],
                account_id,
                event_time,
                count,
                event_time + PAUSE if count >= limit else None,
            )
        )
    return expected


def test_timeout_penalties_match_sequential_reference(spark, data_dir):
    expected = _reference_counts(data_dir, 3)
    assert expected
    assert_rows(accounts.timeout_penalties(spark, data_dir), expected)


@pytest.mark.parametrize("limit", [1, 3, 5])
def test_timeout_penalties_for_account_spanning_many_slices(spark, folder, limit):
    rng = random.Random(limit)
    minutes = 0
    failures = []
    for _ in range(1500):
        minutes += rng.choices([0, 1, 4, 5, 10, 60], [25, 30, 20, 15, 7, 3])[0]
        message = rng.choice(["Timeout", "Timeout", "read timed out", "refused", None])
        account_id = rng.choice([1, 1, 1, 1, 2, None])
        failures.append(
            {
                "account_id": account_id,
                "error_message": message,
                "created_at": at(minutes=minutes),
            }
        )
    burst = {
        "account_id": 1,
        "error_message": "timeout",
        "created_at": failures[700]["created_at"],
    }
    input_dir = folder(error_logs=failures + [burst] * 61)
    assert_rows(
        accounts.timeout_penalties(spark, input_dir, limit=limit),
        _reference_counts(input_dir, limit),
    )


def test_load_and_queue_depth_lower_routing_rank(spark, folder):
    in_flight = {"created_at": at(seconds=1), "duration_ms": 1000}
    input_dir = folder(
        accounts=[{"group_ids": [1, 1], "concurrency": 2}] * 3
        + [{"group_ids": [1], "overload_until": at(hours=1)}],
        usage_logs=[
            {**in_flight, "account_id": account_id} for account_id in (1, 1, 1, 2)
        ],
    )
    skew = (35_000 / 9) ** 0.5
    expected = [
        (1, 1, 3, 3.75, 0, 0, skew),
        (1, 2, 2, 3.25, 50, 0, skew),
        (1, 3, 1, 2.05, 150, 1, skew),
    ]
    assert_rows(accounts.routing_shortlist(spark, input_dir, now=START), expected)
    assert_rows(
        accounts.routing_shortlist(spark, input_dir, now=START, size=1), expected[:1]
    )
