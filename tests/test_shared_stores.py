"""Tests for jobs that consume each other's output through a shared store. Log lines and keys are synthetic."""

import json
from decimal import Decimal
from pathlib import Path

import pytest

from meterflow.operators.reliability.logs import LogFilter
from meterflow.operators.usage.filters import UsageFilter
from meterflow.plans import (
    errors,
    legacy,
    ops_rollups,
    payments,
    probes,
    rating,
    reliability,
    upkeep,
    usage,
)
from meterflow.plans.usage_rollups import read_rollups, usage_rollup_refresh
from meterflow.sources.store import Store
from tests.support.compare import sorted_tuples
from tests.support.tables import at


def test_ingested_errors_and_server_logs_appear_in_reports_and_search(
    spark, folder, store_dir
):
    log_entry = {
        "time": "2025-01-06T00:00:00Z",
        "level": "warn",
        "message": "slow pwd=madeup",
        "fields": {"host": "db7"},
    }
    input_dir = folder(
        usage_logs=[{"group_id": 1}],
        service_groups=[{}],
        error_logs=[{"status_code": 500, "platform": "aster"}],
        exchanges=[
            {"status_code": 500, "group_id": 1},
            {"status_code": 500, "request_path": "/v1beta/x"},
            {},
        ],
        import_lines=[{"line": json.dumps(log_entry)}],
    )
    errors.error_log_ingest(spark, input_dir, store_dir=store_dir)
    restated_df = errors.sla_restatement(spark, input_dir, store_dir=store_dir)
    assert sorted_tuples(
        restated_df, "platform", "ingested", "errors", "sla", "previous_sla"
    ) == [
        ("all", 2, 3, 0.25, 0.5),
        ("aster", 1, 2, Decimal("0.3333"), 0.5),
        ("cirro", 1, 1, 0, None),
    ]
    assert sorted_tuples(reliability.ops_overview(spark, store_dir), "errors") == [
        (1,),
        (2,),
        (3,),
    ]
    errors.server_log_ingest(spark, input_dir, store_dir=store_dir)
    expected_counts = {
        LogFilter(text="pwd=***"): 1,
        LogFilter(text="madeup"): 0,
        LogFilter(text="DB7", in_fields=True): 1,
    }
    assert {
        where: errors.log_search(spark, store_dir, where=where).count()
        for where in expected_counts
    } == expected_counts


def test_rebates_appear_in_reports_and_payout_is_idempotent(spark, folder, store_dir):
    ledger = [{"id": 9, "action": "accrue", "amount": 1, "source_user_id": 3}]
    input_dir = folder(
        users=[
            {"affiliate_ledger": ledger},
            {"inviter_id": 1},
            {"inviter_id": 4},
            {"deleted_at": at()},
        ],
        payment_orders=[
            {"user_id": user_id, "paid_at": at(days=day)}
            for user_id, day in ((2, 0), (2, 1), (3, 0))
        ],
    )
    payments.rebate_accrual(spark, input_dir, store_dir=store_dir)
    assert sorted_tuples(
        payments.affiliate_overview(spark, store_dir), "user_id", "earned"
    ) == [(1, 5), (4, 2)]
    assert sorted_tuples(
        payments.invitee_records(spark, store_dir), "invitee_id", "linked_amount"
    ) == [(2, 20), (3, 10)]
    for expected_payout in (3, 0):
        balances_df = payments.rebate_payout(
            spark, input_dir, now=at(days=3), store_dir=store_dir
        )
        assert sorted_tuples(balances_df) == [
            (1, 0, 0, expected_payout, 2, 5, 2, 3, 0, 103, 3),
            (4, 0, 0, 0, 1, 2, 0, 0, 2, 100, 0),
        ]


def test_standard_reports_read_migrated_store(spark, folder, store_dir):
    paid_at_epoch = int(at().timestamp())
    foreign_keys = {"user_id": 1, "token_id": 1, "channel_id": 1}
    legacy_dump = {
        "users": {"id": 1, "email": "ana@mail.example", "quota": 500_000},
        "tokens": {"id": 1, "user_id": 1, "key": "madeup", "status": 1},
        "channels": {"id": 1},
        "logs": {
            "id": 1,
            "type": 2,
            **foreign_keys,
            "prompt_tokens": 7,
            "quota": 250_000,
        },
        "top_ups": {
            "id": 1,
            "user_id": 1,
            "money": 8,
            "status": "success",
            "complete_time": paid_at_epoch,
        },
    }
    input_dir = folder(
        usage_logs=[{}],
        import_lines=[
            {"feed": f"legacy_{feed}", "line": json.dumps(row)}
            for feed, row in legacy_dump.items()
        ],
    )
    legacy.legacy_migration(spark, input_dir, store_dir=store_dir)
    overall_df = usage.usage_summary(spark, store_dir).where("entity = 'all'")
    assert sorted_tuples(overall_df, "requests", "actual_cost") == [(1, 0.5)]
    statements_df = legacy.legacy_cutover_statements(
        spark, input_dir, now=at(), store_dir=store_dir
    ).drop("last_used_at")
    assert sorted_tuples(statements_df) == [
        (1, "ana@mail.example", 1, 1, 1, 1, 7, 0.5, 0, 8, 0)
    ]


def test_purge_preserves_rollups_whose_raw_rows_have_expired(spark, folder, store_dir):
    usage_rows = [
        {"created_at": at(days=-100)},
        {},
        {"user_id": 2},
        {"user_id": 2, "created_at": at(hours=1)},
    ]
    input_dir = folder(usage_logs=usage_rows)
    usage_rollup_refresh(spark, input_dir, steps=["refresh"], store_dir=store_dir)
    upkeep.retention_sweep(spark, input_dir, store_dir=store_dir)
    purge_filter = UsageFilter(start=at(days=-200), end=at(days=1), user_id=2)
    upkeep.usage_purge(spark, input_dir, where=purge_filter, store_dir=store_dir)
    assert sorted_tuples(
        read_rollups(Store(spark, store_dir)), "grain", "bucket_start", "requests"
    ) == [
        ("day", at(days=-100, hours=-8), 1),
        ("day", at(hours=-8), 1),
        ("hour", at(days=-100), 1),
        ("hour", at(), 1),
    ]


@pytest.mark.parametrize("now", [None, at(days=2)])
def test_future_dated_row_does_not_stall_rollups(spark, folder, store_dir, now):
    def refresh_rollups(now, *days):
        input_dir = folder(
            service_groups=[{}],
            usage_logs=[{"group_id": 1, "created_at": at(days=day)} for day in days],
        )
        usage_rollup_df = usage_rollup_refresh(
            spark, input_dir, steps=["refresh"], now=now, store_dir=store_dir
        )
        return usage_rollup_df, ops_rollups.ops_rollup_daily(
            spark, input_dir, now=now, store_dir=store_dir
        )

    refresh_rollups(None, 0, 999)
    usage_rollup_df, ops_rollup_df = refresh_rollups(now, 0, 999, 1)
    assert (at(days=1),) in sorted_tuples(usage_rollup_df, "bucket_start") and (
        at(days=1).date(),
    ) in sorted_tuples(ops_rollup_df, "day")


def test_probe_history_pruning_leaves_status_board_unchanged(spark, folder, store_dir):
    probe_rows = [
        {
            "checked_at": at(hours=-n * 20),
            "is_primary": n % 3 > 0,
            "http_status": 200,
            "response_text": str(7 + n % 2),
        }
        for n in range(200)
    ]
    input_dir = folder(probe_results=probe_rows)
    assert sorted_tuples(
        upkeep.probe_history_pruning(spark, input_dir, keep=1, store_dir=store_dir),
        "kept",
    ) == [(71,)]
    assert sorted_tuples(probes.probe_status_board(spark, store_dir)) == sorted_tuples(
        probes.probe_status_board(spark, input_dir)
    )


def test_scratch_store_uses_standard_partition_layout(spark, folder):
    rated_df = rating.rate_usage(
        spark, folder(usage_events=[{}, {"created_at": at(days=1)}])
    )
    assert {Path(file).parent.name for file in rated_df.inputFiles()} == {
        "_period=2025-01-06",
        "_period=2025-01-07",
    }
