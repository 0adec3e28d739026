"""Tests for moderation screening and bans. All prompts and scores are synthetic."""

import json
import random
from collections import defaultdict
from datetime import timedelta
from hashlib import sha256

import pytest

from meterflow.operators.payloads.moderation import THRESHOLDS, ModerationFilter
from meterflow.plans import moderation
from meterflow.sources.store import Store
from tests.support import archive
from tests.support.compare import assert_rows, input_rows, records, sorted_tuples
from tests.support.tables import START, at

FLAGGED_SCORES = [{"category": "hate", "score": 0.65}]
HARMLESS_SCORES = [
    {"category": "hate", "score": 0.1},
    {"category": "other", "score": 0.99},
]


def _scores(exchange):
    pairs = [
        (entry["category"], entry["score"])
        for entry in exchange["moderation_scores"] or ()
        if entry
    ]
    return [pair for pair in pairs if None not in pair]


def _is_flagged(exchange):
    return any(
        score >= THRESHOLDS.get(category, 2) for category, score in _scores(exchange)
    )


def _read_sorted_exchanges(data_dir):
    return sorted(
        input_rows(data_dir, "exchanges"),
        key=lambda row: (row["created_at"], row["id"]),
    )


def _make_exchange(text, scores, **columns):
    return {
        "request_body": json.dumps({"messages": [{"role": "user", "content": text}]}),
        "moderation_scores": scores,
        **columns,
    }


def test_screening_matches_sequential_reference(spark, data_dir):
    actual = {
        row["id"]: row
        for row in records(moderation.moderation_screening(spark, data_dir))
    }
    blocked_hashes = set()
    for row in filter(archive.prompt, _read_sorted_exchanges(data_dir)):
        text, images = archive.prompt(row)
        hash_input = "".join(
            [
                f"text:{text}",
                *(f"\nimage:{sha256(image.encode()).hexdigest()}" for image in images),
            ]
        )
        digest = sha256(hash_input.encode()).hexdigest()
        actions = {
            "hash_block": digest in blocked_hashes,
            "skipped": int(digest[:4], 16) % 100 >= 80,
            "error": row["moderation_scores"] is None,
            "block": _is_flagged(row),
            "allow": True,
        }
        action = next(name for name, applies in actions.items() if applies)
        result = actual.pop(row["id"])
        top_score = (
            max([0.0, *(score for _, score in _scores(row))])
            if action in ("block", "allow")
            else None
        )
        assert (result["input_hash"], result["action"], result["top_score"]) == (
            digest,
            action,
            top_score,
        )
        assert not top_score or (result["top_category"], top_score) in _scores(row)
        blocked_hashes |= {digest} if action == "block" else set()
    assert blocked_hashes and not actual


def test_flagged_hashes_and_log_persist_across_runs(spark, folder, store_dir):
    def screen(now, *exchanges):
        tables = folder(exchanges=exchanges)
        return sorted_tuples(
            moderation.moderation_screening(
                spark, tables, now=now, sample_percent=100, store_dir=store_dir
            ),
            "id",
            "action",
        )

    def search(**filters):
        page_df = moderation.moderation_search(
            spark, folder(), where=ModerationFilter(**filters), store_dir=store_dir
        )
        return sorted_tuples(page_df, "id", "excerpt")

    first_batch = [
        _make_exchange("rude password=madeup123", FLAGGED_SCORES, group_id=4),
        _make_exchange("kind " * 100, HARMLESS_SCORES),
    ]
    assert (
        screen(START, *first_batch)
        == screen(START, *first_batch)
        == [(1, "block"), (2, "allow")]
    )
    assert search(result="pass") == [(2, "kind " * 48)]
    assert search(group_id=4) == search(text="RUDE") == [(1, "rude password=[已脱敏]")]

    assert screen(
        at(days=4),
        _make_exchange(
            "rude password=madeup123", HARMLESS_SCORES, id=3, created_at=at(days=4)
        ),
    ) == [(3, "hash_block")]
    assert [row[0] for row in search()] == [1, 3]
    screen(at(days=181))
    assert [row[0] for row in search()] == [3]


def test_non_blocking_mode_logs_and_allows_flagged_requests(spark, folder, store_dir):
    tables = folder(
        exchanges=[
            _make_exchange("rude", FLAGGED_SCORES),
            _make_exchange("rude", HARMLESS_SCORES),
        ]
    )
    screened_df = moderation.moderation_screening(
        spark,
        tables,
        now=START,
        sample_percent=100,
        blocking=False,
        store_dir=store_dir,
    )
    assert sorted_tuples(screened_df, "id", "action") == [(1, "flag"), (2, "allow")]
    for result, expected in {"hit": [(1,)], "blocked": []}.items():
        page_df = moderation.moderation_search(
            spark, tables, where=ModerationFilter(result=result), store_dir=store_dir
        )
        assert sorted_tuples(page_df, "id") == expected


def _reference_violation_counts(data_dir, limit, window):
    history = defaultdict(list)
    last_ban = {}
    expected = []
    for row in _read_sorted_exchanges(data_dir):
        user, time = row["user_id"], row["created_at"]
        if user and user > 0 and _is_flagged(row):
            recent = [
                prior_time
                for prior_time in history[user]
                if time - prior_time <= window
            ]
            count = 1 + sum(
                user not in last_ban or prior_time > last_ban[user]
                for prior_time in recent
            )
            history[user].append(time)
            last_ban.update({user: time} if count >= limit else {})
            expected.append((row["id"], user, time, count, count >= limit))
    return expected


def test_bans_match_sequential_reference(spark, data_dir):
    assert_rows(
        moderation.violation_bans(spark, data_dir),
        _reference_violation_counts(data_dir, 10, timedelta(hours=720)),
    )


@pytest.mark.parametrize("limit", [1, 3, 10])
def test_bans_match_reference_when_user_spans_many_slices(
    spark, folder, store_dir, limit
):
    rng = random.Random(limit)
    hours = 0
    violations = []
    for _ in range(1500):
        hours += rng.choices([0, 1, 100, 360, 720], [40, 45, 10, 4, 1])[0]
        violations.append(
            {
                "user_id": rng.choice([1, 1, 1, 2]),
                "moderation_scores": FLAGGED_SCORES,
                "created_at": at(hours=hours),
            }
        )
    tables = folder(exchanges=violations + [violations[700]] * 60)
    expected = _reference_violation_counts(tables, limit, timedelta(hours=720))
    assert_rows(
        moderation.violation_bans(spark, tables, limit=limit, store_dir=store_dir),
        expected,
    )
    first_bans = {
        user: (user, violation, time)
        for violation, user, time, _, banned in reversed(expected)
        if banned
    }
    assert_rows(
        Store(spark, store_dir).read(moderation.USERS_TO_DISABLE), first_bans.values()
    )
