"""Tests for usage reports, rollups and usage log maintenance against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from meterflow.defaults import utc
from meterflow.functions.measures import TOKEN_COUNTS
from meterflow.operators.search import Page, paginate
from meterflow.operators.usage.filters import UsageFilter
from meterflow.plans import upkeep, usage, usage_rollups
from meterflow.sources.store import Store
from meterflow.sources.stored import USAGE_LOG, load_missing_tables
from tests.support.compare import sorted_tuples
from tests.support.tables import START, at


def _make_request(token_counts, total_cost, actual_cost, **overrides):
    return {
        **dict(zip(TOKEN_COUNTS, token_counts)),
        "total_cost": total_cost,
        "actual_cost": actual_cost,
        **overrides,
    }


THREE_REQUESTS = [
    _make_request(
        (10, 20, 2, 1), 1.0, 0.9, duration_ms=100, created_at=at(hours=2, minutes=5)
    ),
    _make_request(
        (5, 5, 0, 0), 0.5, 0.5, duration_ms=200, created_at=at(hours=2, minutes=20)
    ),
    _make_request(
        (7, 8, 0, 0),
        0.7,
        0.7,
        duration_ms=150,
        created_at=at(hours=3, minutes=10),
        user_id=2,
    ),
]


def test_usage_summary_computes_costs_and_average_durations(spark, folder):
    usage_rows = [
        _make_request((10, 20), 1, 2, account_rate_multiplier=1.5, duration_ms=100),
        _make_request((5, 5), 0.5, 1, account_rate_multiplier=0),
    ]
    summary_df = usage.usage_summary(spark, folder(usage_logs=usage_rows)).where(
        "entity IN ('account', 'all')"
    )
    columns = (
        "entity",
        "requests",
        "tokens",
        "account_cost",
        "total_cost",
        "actual_cost",
        "avg_duration_ms",
    )
    assert sorted_tuples(summary_df, *columns) == [
        ("account", 2, 40, 1.5, 1.5, 3, 50),
        ("all", 2, 40, 1.5, 1.5, 3, 100),
    ]


def test_year_end_date_can_fall_in_first_iso_week_of_next_year(spark, folder):
    trend_df = usage.usage_trend(
        spark, folder(usage_logs=[{"created_at": utc(2024, 12, 29, 16)}])
    )
    assert sorted_tuples(trend_df, "bucket") == [
        ("2024-12",),
        ("2024-12-30",),
        ("2024-12-30 00:00",),
        ("2025-01",),
    ]


def test_profile_averages_over_active_days_and_breaks_peak_ties_by_earliest_day(
    spark, folder
):
    usage_rows = [
        _make_request((100, 200), 1, 1),
        _make_request((50, 100), 1, 1, model="other", created_at=at(days=2)),
    ]
    profile_df = usage.account_usage_profile(spark, folder(usage_logs=usage_rows))
    assert sorted_tuples(
        profile_df, "active_days", "models", "avg_daily_tokens", "peak_cost_day"
    ) == [(2, 2, 225, date(2025, 1, 6))]


@pytest.mark.parametrize(
    ("where", "ids"),
    [
        (UsageFilter(request_type=2, stream=False), [2, 3]),
        (UsageFilter(request_type=3), [4]),
        (UsageFilter(stream=True), [3, 4]),
        (UsageFilter(start=START, end=at(hours=1)), [2, 3, 4]),
        (
            UsageFilter(
                start=at(hours=1), end=at(hours=1), end_included=True, model="it's"
            ),
            [1],
        ),
    ],
)
def test_usage_filters(frame, where, ids):
    streaming_rows = [
        {"request_type": 0, "stream": True},
        {"request_type": 0, "stream": True, "ws_mode": True},
    ]
    usage_df = frame(
        "usage_logs",
        {"created_at": at(hours=1), "model": "it's"},
        {"request_type": 2},
        *streaming_rows
    )
    assert [
        row_id for (row_id,) in sorted_tuples(usage_df.where(where.condition()), "id")
    ] == ids


def test_paginate_sets_has_more_without_exact_total(frame):
    usage_df = frame("usage_logs", *[{}] * 4)
    first_page_df, last_page_df = (
        paginate(usage_df, Page(page_number, 2, descending=False), exact_total=False)
        for page_number in (1, 2)
    )
    assert sorted_tuples(
        first_page_df.union(last_page_df), "id", "position", "has_more"
    ) == [(1, 1, True), (2, 2, True), (3, 3, False), (4, 4, False)]


def test_rollups_resume_from_watermark_and_count_distinct_users(
    spark, folder, store_dir
):
    def run_rollups(usage_rows, *steps):
        rollups_df = usage_rollups.usage_rollup_refresh(
            spark,
            folder(usage_logs=usage_rows),
            steps=steps,
            start=at(days=-5),
            end=at(hours=2, minutes=10),
            store_dir=store_dir,
        )
        return sorted_tuples(
            rollups_df,
            "grain",
            "requests",
            *TOKEN_COUNTS,
            "actual_cost",
            "total_duration_ms",
            "active_users"
        )

    assert [row[:2] for row in run_rollups(THREE_REQUESTS, "backfill")] == [
        ("day", 1),
        ("hour", 1),
    ]
    expected = [
        ("day", 3, 22, 33, 2, 1, Decimal("2.1"), 450, 2),
        ("hour", 1, 7, 8, 0, 0, Decimal("0.7"), 150, 1),
        ("hour", 2, 15, 25, 2, 1, Decimal("1.4"), 300, 1),
    ]
    assert run_rollups(THREE_REQUESTS, "refresh") == expected
    with_late_row = [*THREE_REQUESTS, {"created_at": at(days=-3)}]
    assert run_rollups(with_late_row, "backfill", "refresh") == expected
    assert len(run_rollups(with_late_row, "recompute")) == len(expected) + 2


def test_rollups_are_retained_after_raw_rows_are_removed(spark, folder, store_dir):
    for days in (0, 100):
        input_dir = folder(usage_logs=[{"created_at": at(days=days)}])
        rollups_df = usage_rollups.usage_rollup_refresh(
            spark, input_dir, end=at(days=days + 1), store_dir=store_dir
        )
    assert sorted_tuples(rollups_df.where("grain = 'hour'"), "bucket_start") == [
        (START,),
        (at(days=100),),
    ]


def test_future_dated_row_does_not_advance_watermark_past_scheduled_time(
    spark, folder, store_dir
):
    input_dir = folder(usage_logs=[{}, {"created_at": at(days=999)}])
    usage_rollups.usage_rollup_refresh(
        spark, input_dir, steps=["refresh"], now=at(hours=1), store_dir=store_dir
    )
    assert usage_rollups.watermark(Store(spark, store_dir)) == at(hours=1)


def test_append_rerun_adds_only_events_without_request_id(spark, folder, store_dir):
    events = [
        {"request_id": " a "},
        {"request_id": "a"},
        {"request_id": "old"},
        {"request_id": " "},
        {"event_id": 4, "request_id": " "},
    ]
    input_dir = folder(usage_events=events, usage_logs=[{"id": 9, "request_id": "old"}])
    run_results = [
        sorted_tuples(
            upkeep.usage_log_append(spark, input_dir, store_dir=store_dir),
            "event_id",
            "request_id",
        )
        for _ in range(2)
    ]
    assert run_results == [[(1, "a"), (4, None)], [(4, None)]]
    ids = sorted_tuples(Store(spark, store_dir).read(USAGE_LOG), "id")
    assert len(set(ids)) == 4 and min(ids) == (9,)


def test_purge_requires_time_range(spark, folder):
    with pytest.raises(ValueError, match="time range"):
        upkeep.usage_purge(spark, folder(), where=UsageFilter(start=START, user_id=1))


def test_purge_with_store_dir_requires_explicit_filter(spark, folder, store_dir):
    with pytest.raises(ValueError, match="its own filter"):
        upkeep.usage_purge(spark, folder(), store_dir=store_dir)


def test_interrupted_purge_resumes_and_removes_empty_buckets(spark, folder, store_dir):
    input_dir, store = folder(usage_logs=THREE_REQUESTS), Store(spark, store_dir)
    second_user_filter = UsageFilter(start=START, end=at(days=1), user_id=2)
    load_missing_tables(store, input_dir, USAGE_LOG)
    upkeep.request_purge(store, second_user_filter)
    upkeep.usage_purge(
        spark,
        input_dir,
        where=UsageFilter(start=START, end=at(days=1), user_id=7),
        store_dir=store_dir,
    )
    rerun_df = upkeep.usage_purge(
        spark, input_dir, where=second_user_filter, store_dir=store_dir
    )

    assert sorted_tuples(rerun_df, "deleted", "requests", "active_users") == [(0, 2, 1)]
    store = Store(spark, store_dir)
    assert [
        (task["status"], task["deleted"]) for task in store.mark(upkeep.PURGE_TASKS)
    ] == [("succeeded", n) for n in (1, 0, 0)]
    assert sorted_tuples(store.read(usage_rollups.TOTALS["hour"]), "bucket_start") == [
        (at(hours=2),)
    ]


def test_retention_sweep_is_idempotent(spark, folder, store_dir):
    input_dir = folder(
        usage_logs=[
            {"created_at": at(hours=1)},
            {"created_at": at(hours=1, microseconds=-1)},
        ],
        error_logs=[{}],
    )

    def run_retention():
        summary_df = upkeep.retention_sweep(
            spark,
            input_dir,
            now=at(days=90, hours=1),
            error_days=0,
            store_dir=store_dir,
        )
        return sorted_tuples(summary_df, "table_name", "kept", "deleted")

    assert [run_retention(), run_retention()] == [
        [("error_logs", 0, 1), ("usage_logs", 1, 1)],
        [("usage_logs", 1, 0)],
    ]


def test_billing_key_archive_skips_already_archived_keys(spark, folder, store_dir):
    input_dir = folder(usage_logs=[{"request_id": "a"}])
    upkeep.billing_key_archive(
        spark, input_dir, runs_at=[at(days=366)], store_dir=store_dir
    )
    store = Store(spark, store_dir)
    store.save(upkeep.HOT_KEYS, store.read(upkeep.ARCHIVED_KEYS).drop("moved_by"))
    keys_df = upkeep.billing_key_archive(
        spark, input_dir, runs_at=[at(days=367)], store_dir=store_dir
    )
    assert sorted_tuples(keys_df, "request_id", "store", "moved_by") == [
        ("a", "archive", 1)
    ]


def test_request_id_repair_preserves_all_rows_and_is_idempotent(
    spark, folder, store_dir
):
    input_dir = folder(
        usage_logs=[
            {"request_id": "a"},
            {"request_id": "a"},
            {"request_id": "a", "api_key_id": 2},
            {"request_id": ""},
        ]
    )
    run_results = [
        sorted_tuples(
            upkeep.request_id_repair(spark, input_dir, store_dir=store_dir),
            "id",
            "reason",
            "kept_id",
        )
        for _ in range(2)
    ]
    assert run_results == [[(2, "repeat", 1), (4, "empty", None)], []]
    assert sorted_tuples(
        Store(spark, store_dir).read(USAGE_LOG), "id", "request_id"
    ) == [(1, "a"), (2, None), (3, "a"), (4, None)]


def test_integrity_violations_are_stored_for_audit(spark, folder, store_dir):
    upkeep.integrity_report(
        spark,
        folder(
            users=[{"allowed_group_ids": [5, 5, None]}], error_logs=[{"user_id": 2}]
        ),
        store_dir=store_dir,
    )
    assert sorted_tuples(Store(spark, store_dir).read(upkeep.VIOLATIONS)) == [
        ("allowed_group", 1, 2),
        ("error_user", 1, 1),
    ]
